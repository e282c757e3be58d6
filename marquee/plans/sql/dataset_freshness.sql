-- Latest run and load, distinct run days and snapshots, and reruns per dataset and feed.
WITH per_run AS (
  SELECT dataset, feed, run_date, region, count(DISTINCT snapshot_id) AS fetches
  FROM listing_pages GROUP BY ALL
)
SELECT l.dataset, l.feed, max(l.run_date) AS last_run_date, max(l.loaded_at) AS last_loaded_at,
       count(DISTINCT l.run_date) AS run_dates, count(DISTINCT l.snapshot_id) AS snapshots,
       (SELECT count(*) FROM per_run p
        WHERE p.dataset = l.dataset AND p.feed = l.feed AND p.fetches >= 2) AS reruns
FROM listing_pages l GROUP BY l.dataset, l.feed
