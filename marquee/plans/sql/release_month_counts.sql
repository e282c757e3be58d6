-- Records per feed and strict release month ('Oct 2026'), invalid dates as a NULL group.
SELECT feed,
       strftime(CASE WHEN regexp_matches(r.release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(r.release_date, '%Y-%m-%d') AS DATE) END, '%b %Y')
         AS release_month,
       count(*) AS movie_count
FROM (SELECT feed, unnest(results) AS r FROM listing_pages)
GROUP BY ALL
