-- Lookup entries of every accepted genres reply.
WITH ok AS (
  SELECT response_id, dataset, run_date, language, body FROM page_responses
  WHERE feed = 'genres' AND status = 200 AND body IS NOT NULL AND NOT regexp_matches(body, '^\s*$')
    AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AND CASE WHEN json_valid(body) THEN json_type(body, '$.genres') END = 'ARRAY'
), elems AS (
  SELECT response_id, dataset, run_date, language, unnest(json_extract(body, '$.genres[*]')) AS e,
         generate_subscripts(json_extract(body, '$.genres[*]'), 1) AS pos
  FROM ok
)
SELECT response_id, dataset, run_date, language, CAST(pos - 1 AS INTEGER) AS pos,
       CAST(json_extract(e, '$.id') AS BIGINT) AS genre_id, json_extract_string(e, '$.name') AS name
FROM elems
