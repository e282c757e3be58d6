-- Live landing objects whose name ends in '.json' (case-sensitive).
SELECT object_id, bucket, path, generation FROM landing_files
WHERE deleted_at IS NULL AND suffix(path, '.json')
