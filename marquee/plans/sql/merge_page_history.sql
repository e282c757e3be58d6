-- Page history keys after upserting the newest accepted list replies (latest fetched_at, then
-- greater response_id): where each key's row comes from and how many records it holds.
WITH ok AS (
  SELECT * FROM page_responses
  WHERE feed <> 'genres' AND status = 200 AND body IS NOT NULL AND NOT regexp_matches(body, '^\s*$')
    AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') END = 'ARRAY'
), newest AS (
  SELECT snapshot_id, page, arg_max(response_id, (fetched_at, response_id)) AS response_id,
         arg_max(json_array_length(body, '$.results'), (fetched_at, response_id)) AS reply_count
  FROM ok GROUP BY snapshot_id, page
), hist AS (
  SELECT snapshot_id, page, max(len(results)) AS history_count FROM listing_pages GROUP BY snapshot_id, page
)
SELECT coalesce(h.snapshot_id, n.snapshot_id) AS snapshot_id, coalesce(h.page, n.page) AS page,
       CASE WHEN n.response_id IS NOT NULL THEN 'reply' ELSE 'history' END AS source,
       n.response_id,
       CAST(CASE WHEN n.response_id IS NOT NULL THEN n.reply_count ELSE h.history_count END AS INTEGER)
         AS record_count
FROM hist h FULL JOIN newest n ON h.snapshot_id = n.snapshot_id AND h.page = n.page
