-- Every raw reply classified, with the first reason that rejects it.
SELECT response_id, snapshot_id, page, reason IS NULL AS accepted, reason
FROM (
  SELECT response_id, snapshot_id, page,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'no_body'
              WHEN NOT (json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT') THEN 'bad_json'
              WHEN feed = 'genres' AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.genres') END, '') <> 'ARRAY' THEN 'no_array'
              WHEN feed <> 'genres' AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.results') END, '') <> 'ARRAY' THEN 'no_array'
         END AS reason
  FROM page_responses)
