-- Each movie's rank (first occurrence order among distinct ids) in the counted snapshot of a series run,
-- and its rank on the series' previous run.
WITH fetches AS (
  SELECT dataset, feed, region, run_date, snapshot_id, max(loaded_at) AS loaded_at
  FROM listing_pages GROUP BY ALL
), chosen AS (
  SELECT dataset, feed, region, run_date, snapshot_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, feed, region, run_date
                                 ORDER BY loaded_at DESC, snapshot_id DESC) AS k
    FROM fetches) WHERE k = 1
), firsts AS (
  SELECT snapshot_id, r.id AS id, min(page * 1000000 + pos) AS first_at
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages WHERE snapshot_id IN (SELECT snapshot_id FROM chosen))
  GROUP BY ALL
), ranks AS (
  SELECT c.dataset, c.feed, c.region, c.run_date, f.id,
         row_number() OVER (PARTITION BY c.dataset, c.feed, c.region, c.run_date, f.snapshot_id
                            ORDER BY f.first_at) AS rank
  FROM firsts f JOIN chosen c ON f.snapshot_id = c.snapshot_id
), runs AS (
  SELECT dataset, feed, region, run_date,
         lag(run_date) OVER (PARTITION BY dataset, feed, region ORDER BY run_date) AS prev_run_date
  FROM (SELECT DISTINCT dataset, feed, region, run_date FROM chosen)
)
SELECT r.dataset, r.feed, r.region, r.run_date, r.id, CAST(r.rank AS INTEGER) AS rank,
       CAST(p.rank AS INTEGER) AS prev_rank, CAST(p.rank - r.rank AS INTEGER) AS change
FROM ranks r
JOIN runs u ON r.dataset = u.dataset AND r.feed = u.feed AND r.region IS NOT DISTINCT FROM u.region
           AND r.run_date = u.run_date
LEFT JOIN ranks p ON p.dataset = r.dataset AND p.feed = r.feed AND p.region IS NOT DISTINCT FROM r.region
                 AND p.run_date = u.prev_run_date AND p.id IS NOT DISTINCT FROM r.id
