-- Exact nearest-rank median, 90th and 99th percentile of popularity per feed:
-- the value at position ceil(X * n / 100) of the ascending non-NULL values.
WITH vals AS (
  SELECT feed, r.popularity AS v FROM (SELECT feed, unnest(results) AS r FROM listing_pages)
), feeds AS (
  SELECT DISTINCT feed FROM vals
), ranked AS (
  SELECT feed, v, row_number() OVER (PARTITION BY feed ORDER BY v) AS pos,
         count(*) OVER (PARTITION BY feed) AS n
  FROM vals WHERE v IS NOT NULL
)
SELECT f.feed, CAST(coalesce(max(r.n), 0) AS BIGINT) AS n,
       max(CASE WHEN r.pos = (50 * r.n + 99) // 100 THEN r.v END) AS p50,
       max(CASE WHEN r.pos = (90 * r.n + 99) // 100 THEN r.v END) AS p90,
       max(CASE WHEN r.pos = (99 * r.n + 99) // 100 THEN r.v END) AS p99
FROM feeds f LEFT JOIN ranked r ON f.feed = r.feed
GROUP BY f.feed
