-- Distinct movies of popular and top_rated per dataset, region and run day, their overlap and Jaccard index.
WITH combos AS (
  SELECT DISTINCT dataset, region, run_date FROM listing_pages WHERE feed IN ('popular', 'top_rated')
), ids AS (
  SELECT dataset, region, run_date, r.id AS id,
         max(CASE WHEN feed = 'popular' THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN feed = 'top_rated' THEN 1 ELSE 0 END) AS t
  FROM (SELECT dataset, region, run_date, feed, unnest(results) AS r FROM listing_pages
        WHERE feed IN ('popular', 'top_rated'))
  WHERE r.id IS NOT NULL
  GROUP BY ALL
), sets AS (
  SELECT dataset, region, run_date, sum(p) AS n_popular, sum(t) AS n_top_rated,
         count_if(p = 1 AND t = 1) AS n_both, count(*) AS n_union
  FROM ids GROUP BY ALL
)
SELECT c.dataset, c.region, c.run_date,
       CAST(coalesce(s.n_popular, 0) AS BIGINT) AS n_popular,
       CAST(coalesce(s.n_top_rated, 0) AS BIGINT) AS n_top_rated,
       CAST(coalesce(s.n_both, 0) AS BIGINT) AS n_both,
       CASE WHEN coalesce(s.n_union, 0) > 0 THEN s.n_both / s.n_union END AS jaccard
FROM combos c LEFT JOIN sets s ON c.dataset = s.dataset AND c.region IS NOT DISTINCT FROM s.region
                              AND c.run_date = s.run_date
