-- Maximal streaks of consecutive series run dates (dataset, region) on which an id is in now_playing.
WITH dates AS (
  SELECT dataset, region, run_date,
         row_number() OVER (PARTITION BY dataset, region ORDER BY run_date) AS n
  FROM (SELECT DISTINCT dataset, region, run_date FROM listing_pages WHERE feed = 'now_playing')
), ids AS (
  SELECT DISTINCT dataset, region, run_date, r.id AS id
  FROM (SELECT dataset, region, run_date, unnest(results) AS r FROM listing_pages
        WHERE feed = 'now_playing')
  WHERE r.id IS NOT NULL
), numbered AS (
  SELECT i.dataset, i.region, i.id, i.run_date, d.n,
         d.n - row_number() OVER (PARTITION BY i.dataset, i.region, i.id ORDER BY d.n) AS island
  FROM ids i JOIN dates d ON i.dataset = d.dataset AND i.region IS NOT DISTINCT FROM d.region
                         AND i.run_date = d.run_date
)
SELECT dataset, region, id, min(run_date) AS start_date, max(run_date) AS end_date, count(*) AS runs
FROM numbered GROUP BY dataset, region, id, island
