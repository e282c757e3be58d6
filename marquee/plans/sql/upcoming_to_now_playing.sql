-- Days from a movie's first upcoming run day to its first now_playing run day on or after it, per dataset and region.
WITH ids AS (
  SELECT DISTINCT dataset, region, feed, run_date, r.id AS id
  FROM (SELECT dataset, region, feed, run_date, unnest(results) AS r FROM listing_pages
        WHERE feed IN ('upcoming', 'now_playing'))
  WHERE r.id IS NOT NULL
), up AS (
  SELECT dataset, region, id, min(run_date) AS first_upcoming FROM ids WHERE feed = 'upcoming' GROUP BY ALL
)
SELECT u.dataset, u.region, u.id, u.first_upcoming, min(n.run_date) AS first_now_playing,
       CAST(min(n.run_date) - u.first_upcoming AS INTEGER) AS days
FROM up u JOIN ids n ON n.feed = 'now_playing' AND n.dataset = u.dataset
                    AND n.region IS NOT DISTINCT FROM u.region AND n.id = u.id
                    AND n.run_date >= u.first_upcoming
GROUP BY u.dataset, u.region, u.id, u.first_upcoming
