-- Weekly (Monday-start) exact mean vote per genre name over all now_playing records.
WITH pairs AS (
  SELECT run_date, r.vote_average AS vote_average, unnest(r.genre_ids) AS genre_id
  FROM (SELECT run_date, unnest(results) AS r FROM listing_pages WHERE feed = 'now_playing')
), lookup AS (
  SELECT g.id AS genre_id, g.name AS name FROM (
    SELECT unnest(genres) AS g FROM (
      SELECT genres FROM genre_lists WHERE language = 'en-US'
      ORDER BY fetched_at DESC, list_id DESC LIMIT 1))
), sums AS (
  SELECT l.name AS genre_name, CAST(date_trunc('week', p.run_date) AS DATE) AS week_start,
         CAST(sum(CAST(p.vote_average AS DECIMAL(20,6))) * 1000000 AS HUGEINT) AS t,
         count(p.vote_average) AS n, count(*) AS pairs
  FROM pairs p JOIN lookup l ON p.genre_id = l.genre_id
  GROUP BY ALL
)
SELECT genre_name, week_start,
       CASE WHEN n > 0 THEN sign(t) * ((200 * abs(t) + 1000000 * n) // (2000000 * n)) / 100.0 END
         AS average_vote,
       pairs
FROM sums
