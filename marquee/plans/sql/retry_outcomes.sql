-- Per requested (snapshot_id, page): replies, highest attempt, final status, success, first and last fetch.
WITH screened AS (
  SELECT *, (status = 200 AND body IS NOT NULL AND NOT regexp_matches(body, '^\s*$')
             AND coalesce(json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
             AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, CASE WHEN feed = 'genres' THEN '$.genres' ELSE '$.results' END) END
                          = 'ARRAY', false)) AS ok
  FROM page_responses
)
SELECT snapshot_id, page, count(*) AS replies, max(attempt) AS max_attempt,
       arg_max(status, (fetched_at, response_id)) AS final_status,
       bool_or(coalesce(ok, false)) AS accepted,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM screened GROUP BY snapshot_id, page
