-- Records per feed and genre id over the uncut history, labelled by lookup name, orphans kept.
WITH counts AS (
  SELECT feed, genre_id, count(*) AS movie_count
  FROM (SELECT feed, unnest(r.genre_ids) AS genre_id
        FROM (SELECT feed, unnest(results) AS r FROM listing_pages))
  GROUP BY ALL
), lookup AS (
  SELECT g.id AS genre_id, g.name AS name FROM (
    SELECT unnest(genres) AS g FROM (
      SELECT genres FROM genre_lists WHERE language = 'en-US'
      ORDER BY fetched_at DESC, list_id DESC LIMIT 1))
)
SELECT c.feed, c.genre_id, l.name, c.movie_count
FROM counts c LEFT JOIN lookup l ON c.genre_id = l.genre_id
