-- Versions of each movie's displayed title: runs of consecutive appearances with the same exact title.
WITH apps AS (
  SELECT r.id AS id, r.title AS title, loaded_at, snapshot_id, page, pos
  FROM (SELECT snapshot_id, page, loaded_at, unnest(results) AS r,
               generate_subscripts(results, 1) AS pos FROM listing_pages)
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN title IS NOT DISTINCT FROM lag(title) OVER w THEN 0 ELSE 1 END AS opens
  FROM apps
  WINDOW w AS (PARTITION BY id ORDER BY loaded_at, snapshot_id, page, pos)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY loaded_at, snapshot_id, page, pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
), versions AS (
  SELECT id, version, max(title) AS title, min(loaded_at) AS valid_from, count(*) AS appearances
  FROM numbered GROUP BY id, version
)
SELECT id, title, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, appearances
FROM versions
