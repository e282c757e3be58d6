-- Pages 1..max(T, 1) of each list snapshot with an accepted page 1 (T from its latest accepted page 1),
-- and whether each page has an accepted reply.
WITH ok AS (
  SELECT snapshot_id, page, fetched_at, response_id,
         CAST(json_extract(body, '$.total_pages') AS BIGINT) AS total_pages
  FROM page_responses
  WHERE feed <> 'genres' AND status = 200 AND body IS NOT NULL AND NOT regexp_matches(body, '^\s*$')
    AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') END = 'ARRAY'
), first_pages AS (
  SELECT snapshot_id, arg_max(total_pages, (fetched_at, response_id)) AS t
  FROM ok WHERE page = 1 GROUP BY snapshot_id
), planned AS (
  SELECT snapshot_id, unnest(generate_series(1, greatest(coalesce(t, 1), 1))) AS page FROM first_pages
)
SELECT p.snapshot_id, p.page,
       EXISTS (SELECT 1 FROM ok o WHERE o.snapshot_id = p.snapshot_id AND o.page = p.page) AS fetched
FROM planned p
