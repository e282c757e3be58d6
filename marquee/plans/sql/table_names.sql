-- Raw table name (text before the first '.', plus '_table') of every distinct landing object name.
SELECT DISTINCT bucket, path, split_part(path, '.', 1) || '_table' AS table_name FROM landing_files
