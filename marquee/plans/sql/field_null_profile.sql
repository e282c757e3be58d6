-- Missing, empty and malformed record fields per feed.
SELECT feed, count(*) AS records,
       count_if(r.popularity IS NULL) AS null_popularity,
       count_if(r.popularity < 0) AS negative_popularity,
       count_if(r.vote_average IS NULL) AS null_vote_average,
       count_if(r.release_date IS NULL) AS null_release_date,
       count_if(r.release_date = '') AS empty_release_date,
       count_if(r.release_date IS NOT NULL AND r.release_date <> ''
                AND NOT coalesce(regexp_matches(r.release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                 AND try_strptime(r.release_date, '%Y-%m-%d') IS NOT NULL, false))
         AS invalid_release_date,
       count_if(r.genre_ids IS NULL) AS null_genre_ids,
       count_if(len(r.genre_ids) = 0) AS empty_genre_ids,
       count_if(r.overview IS NULL) AS null_overview,
       count_if(r.overview = '') AS empty_overview
FROM (SELECT feed, unnest(results) AS r FROM listing_pages)
GROUP BY feed
