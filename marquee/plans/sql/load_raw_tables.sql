-- What loading does with each current live '.json' object: its raw table name and whether
-- it loads, collides (case-insensitively, within its bucket) or has an invalid name.
WITH cur AS (
  SELECT bucket, path, max(generation) AS generation FROM landing_files
  WHERE deleted_at IS NULL GROUP BY bucket, path
), cand AS (
  SELECT bucket, path, generation, split_part(path, '.', 1) || '_table' AS table_name
  FROM cur WHERE suffix(path, '.json')
), flagged AS (
  SELECT *, regexp_full_match(table_name, '[A-Za-z_][A-Za-z0-9_]*') AND length(table_name) > 6 AS valid
  FROM cand
)
SELECT bucket, path, generation, table_name,
       CASE WHEN NOT valid THEN 'invalid_name'
            WHEN sum(CASE WHEN valid THEN 1 ELSE 0 END) OVER (PARTITION BY bucket, lower(table_name)) > 1
              THEN 'collision'
            ELSE 'load' END AS status
FROM flagged
