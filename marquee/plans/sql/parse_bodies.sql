-- Typed records of every accepted list-feed reply.
WITH ok AS (
  SELECT response_id, body FROM page_responses
  WHERE feed <> 'genres' AND status = 200 AND body IS NOT NULL AND NOT regexp_matches(body, '^\s*$')
    AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') END = 'ARRAY'
), elems AS (
  SELECT response_id, unnest(json_extract(body, '$.results[*]')) AS e,
         generate_subscripts(json_extract(body, '$.results[*]'), 1) AS pos
  FROM ok
)
SELECT response_id, CAST(pos - 1 AS INTEGER) AS pos,
       CAST(json_extract(e, '$.id') AS BIGINT) AS id,
       json_extract_string(e, '$.title') AS title,
       CAST(json_extract(e, '$.popularity') AS DOUBLE) AS popularity,
       CAST(json_extract(e, '$.vote_average') AS DOUBLE) AS vote_average,
       json_extract_string(e, '$.release_date') AS release_date,
       CAST(json_extract(e, '$.genre_ids') AS BIGINT[]) AS genre_ids
FROM elems
