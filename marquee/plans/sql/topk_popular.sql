-- The 250 most popular records of every snapshot (NULL popularity as 0.0), ties by page then position.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.id, r.popularity
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages)
)
SELECT snapshot_id, CAST(rnk AS INTEGER) AS rank, page, CAST(pos AS INTEGER) AS pos, id, popularity
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                   ORDER BY coalesce(popularity, 0.0) DESC, page, pos) AS rnk
      FROM records)
WHERE rnk <= 250
