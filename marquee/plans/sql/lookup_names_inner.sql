-- Every record and genre id pair with a lookup entry of the latest en-US genre list.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.id, r.genre_ids
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages)
), tags AS (
  SELECT snapshot_id, page, pos, id, unnest(genre_ids) AS genre_id FROM records
), lookup AS (
  SELECT g.id AS genre_id, g.name AS name FROM (
    SELECT unnest(genres) AS g FROM (
      SELECT genres FROM genre_lists WHERE language = 'en-US'
      ORDER BY fetched_at DESC, list_id DESC LIMIT 1))
)
SELECT t.snapshot_id, t.page, CAST(t.pos AS INTEGER) AS pos, t.id, t.genre_id, l.name
FROM tags t JOIN lookup l ON t.genre_id = l.genre_id
