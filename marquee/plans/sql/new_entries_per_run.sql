-- Distinct movies per series run, and those new or dropped since the series' previous run.
WITH runs AS (
  SELECT dataset, feed, region, run_date,
         lag(run_date) OVER (PARTITION BY dataset, feed, region ORDER BY run_date) AS prev_run_date
  FROM (SELECT DISTINCT dataset, feed, region, run_date FROM listing_pages)
), ids AS (
  SELECT DISTINCT dataset, feed, region, run_date, r.id AS id
  FROM (SELECT dataset, feed, region, run_date, unnest(results) AS r FROM listing_pages)
  WHERE r.id IS NOT NULL
)
SELECT u.dataset, u.feed, u.region, u.run_date,
       (SELECT count(*) FROM ids i WHERE i.dataset = u.dataset AND i.feed = u.feed
          AND i.region IS NOT DISTINCT FROM u.region AND i.run_date = u.run_date) AS movies,
       CASE WHEN u.prev_run_date IS NOT NULL THEN
         (SELECT count(*) FROM ids i WHERE i.dataset = u.dataset AND i.feed = u.feed
            AND i.region IS NOT DISTINCT FROM u.region AND i.run_date = u.run_date
            AND NOT EXISTS (SELECT 1 FROM ids j WHERE j.dataset = u.dataset AND j.feed = u.feed
                              AND j.region IS NOT DISTINCT FROM u.region
                              AND j.run_date = u.prev_run_date AND j.id = i.id)) END AS new_movies,
       CASE WHEN u.prev_run_date IS NOT NULL THEN
         (SELECT count(*) FROM ids j WHERE j.dataset = u.dataset AND j.feed = u.feed
            AND j.region IS NOT DISTINCT FROM u.region AND j.run_date = u.prev_run_date
            AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.dataset = u.dataset AND i.feed = u.feed
                              AND i.region IS NOT DISTINCT FROM u.region
                              AND i.run_date = u.run_date AND i.id = j.id)) END AS dropped_movies
FROM runs u
