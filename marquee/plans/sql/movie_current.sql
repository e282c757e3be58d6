-- One row per movie id: values of its latest appearance, first and last run day, distinct snapshots.
WITH apps AS (
  SELECT snapshot_id, page, run_date, loaded_at, pos, r.id AS id, r.title, r.popularity,
         r.vote_average, r.vote_count, r.release_date
  FROM (SELECT snapshot_id, page, run_date, loaded_at, unnest(results) AS r,
               generate_subscripts(results, 1) AS pos FROM listing_pages)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY loaded_at DESC, snapshot_id DESC, page ASC, pos ASC) AS k
    FROM apps) WHERE k = 1
), stats AS (
  SELECT id, min(run_date) AS first_seen, max(run_date) AS last_seen,
         count(DISTINCT snapshot_id) AS snapshots
  FROM apps GROUP BY id
)
SELECT l.id, l.title, l.popularity, l.vote_average, l.vote_count, l.release_date,
       s.first_seen, s.last_seen, s.snapshots
FROM latest l JOIN stats s ON l.id IS NOT DISTINCT FROM s.id
