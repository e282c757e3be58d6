-- Mean vote per genre name over each now_playing snapshot's top-250 popularity cut,
-- exact decimal mean rounded to two places with halves away from zero.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.popularity, r.vote_average, r.genre_ids
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages WHERE feed = 'now_playing')
), cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                 ORDER BY coalesce(popularity, 0.0) DESC, page, pos) AS rnk
    FROM records) WHERE rnk <= 250
), pairs AS (
  SELECT snapshot_id, vote_average, unnest(genre_ids) AS genre_id FROM cut
), lookup AS (
  SELECT g.id AS genre_id, g.name AS name FROM (
    SELECT unnest(genres) AS g FROM (
      SELECT genres FROM genre_lists WHERE language = 'en-US'
      ORDER BY fetched_at DESC, list_id DESC LIMIT 1))
), sums AS (
  SELECT p.snapshot_id, l.name AS genre_name,
         CAST(sum(CAST(p.vote_average AS DECIMAL(20,6))) * 1000000 AS HUGEINT) AS t,
         count(p.vote_average) AS n
  FROM pairs p JOIN lookup l ON p.genre_id = l.genre_id
  GROUP BY p.snapshot_id, l.name
)
SELECT snapshot_id, genre_name,
       CASE WHEN n > 0 THEN sign(t) * ((200 * abs(t) + 1000000 * n) // (2000000 * n)) / 100.0 END
         AS average_vote
FROM sums
