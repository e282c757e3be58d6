-- Page rows, records, distinct movies, mean vote and top popularity per snapshot.
WITH pages AS (
  SELECT snapshot_id, max(dataset) AS dataset, max(run_date) AS run_date,
         max(feed) AS feed, max(region) AS region, count(*) AS page_rows,
         sum(coalesce(len(results), 0)) AS records
  FROM listing_pages GROUP BY snapshot_id
), recs AS (
  SELECT snapshot_id, count(DISTINCT r.id) AS movies, avg(r.vote_average) AS mean_vote,
         max(r.popularity) AS max_popularity
  FROM (SELECT snapshot_id, unnest(results) AS r FROM listing_pages) GROUP BY snapshot_id
)
SELECT p.snapshot_id, p.dataset, p.run_date, p.feed, p.region, p.page_rows,
       CAST(p.records AS BIGINT) AS records, coalesce(r.movies, 0) AS movies, r.mean_vote,
       r.max_popularity
FROM pages p LEFT JOIN recs r ON p.snapshot_id = r.snapshot_id
