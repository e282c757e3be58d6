-- Request paths with every api_key query parameter removed.
WITH split AS (
  SELECT response_id, request_path AS p, strpos(request_path, '?') AS q,
         split_part(request_path, '?', 1) AS base,
         list_filter(string_split(substr(request_path, strpos(request_path, '?') + 1), '&'),
                     lambda kv: split_part(kv, '=', 1) <> 'api_key') AS params
  FROM page_responses
)
SELECT response_id,
       CASE WHEN q = 0 THEN p
            WHEN len(params) = 0 THEN base
            ELSE base || '?' || array_to_string(params, '&') END AS request_path
FROM split
