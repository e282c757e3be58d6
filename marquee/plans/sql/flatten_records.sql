-- One row per element of results of every loaded listing page, with page and 0-based position.
SELECT snapshot_id, feed, page, CAST(pos - 1 AS INTEGER) AS pos,
       r.id, r.title, r.original_title, r.original_language, r.overview, r.popularity,
       r.vote_average, r.vote_count, r.release_date, r.genre_ids, r.adult, r.video, r.poster_path
FROM (SELECT snapshot_id, feed, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
      FROM listing_pages)
