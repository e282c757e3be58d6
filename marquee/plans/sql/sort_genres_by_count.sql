-- Genre ids ranked by how many now_playing records carry them; ties by ascending id.
WITH counts AS (
  SELECT genre_id, count(*) AS movie_count
  FROM (SELECT unnest(r.genre_ids) AS genre_id
        FROM (SELECT unnest(results) AS r FROM listing_pages WHERE feed = 'now_playing'))
  GROUP BY genre_id
)
SELECT genre_id, movie_count,
       CAST(row_number() OVER (ORDER BY movie_count DESC, genre_id ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
