-- The ten movies listed most often in now_playing per genre id (each record counts once per distinct id).
WITH per_record AS (
  SELECT r.id AS id, unnest(list_distinct(list_filter(r.genre_ids, lambda g: g IS NOT NULL))) AS genre_id
  FROM (SELECT unnest(results) AS r FROM listing_pages WHERE feed = 'now_playing')
), counts AS (
  SELECT genre_id, id, count(*) AS appearances FROM per_record GROUP BY ALL
)
SELECT genre_id, CAST(rnk AS INTEGER) AS rank, id, appearances
FROM (SELECT *, row_number() OVER (PARTITION BY genre_id
                                   ORDER BY appearances DESC, id ASC NULLS LAST) AS rnk FROM counts)
WHERE rnk <= 10
