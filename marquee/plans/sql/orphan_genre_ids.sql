-- Genre ids used by records but absent from the latest en-US genre list.
WITH tags AS (
  SELECT r.id AS id, unnest(r.genre_ids) AS genre_id
  FROM (SELECT unnest(results) AS r FROM listing_pages)
), lookup AS (
  SELECT g.id AS genre_id FROM (
    SELECT unnest(genres) AS g FROM (
      SELECT genres FROM genre_lists WHERE language = 'en-US'
      ORDER BY fetched_at DESC, list_id DESC LIMIT 1))
)
SELECT genre_id, count(*) AS occurrences, count(DISTINCT id) AS movies
FROM tags
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM lookup WHERE genre_id IS NOT NULL)
GROUP BY genre_id
