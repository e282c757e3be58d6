-- Records per genre id in each now_playing snapshot's top-250 cut, labelled with
-- lookup names; unknown ids keep a NULL name, ids sharing a name stay apart.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.popularity, r.genre_ids
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages WHERE feed = 'now_playing')
), cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                 ORDER BY coalesce(popularity, 0.0) DESC, page, pos) AS rnk
    FROM records) WHERE rnk <= 250
), counts AS (
  SELECT snapshot_id, genre_id, count(*) AS movie_count
  FROM (SELECT snapshot_id, unnest(genre_ids) AS genre_id FROM cut) GROUP BY ALL
), lookup AS (
  SELECT g.id AS genre_id, g.name AS name FROM (
    SELECT unnest(genres) AS g FROM (
      SELECT genres FROM genre_lists WHERE language = 'en-US'
      ORDER BY fetched_at DESC, list_id DESC LIMIT 1))
)
SELECT c.snapshot_id, l.name, c.movie_count
FROM counts c LEFT JOIN lookup l ON c.genre_id = l.genre_id
