-- The greatest live generation of every landing object name that has a live version.
SELECT bucket, path, arg_max(object_id, generation) AS object_id, max(generation) AS generation,
       arg_max(size_bytes, generation) AS size_bytes, arg_max(updated_at, generation) AS updated_at
FROM landing_files WHERE deleted_at IS NULL GROUP BY bucket, path
