-- The five highest-voted records of every snapshot, ties by title then page then position.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.id, r.title, r.vote_average
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages)
)
SELECT snapshot_id, CAST(rnk AS INTEGER) AS rank, page, CAST(pos AS INTEGER) AS pos, id, title, vote_average
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                   ORDER BY vote_average DESC NULLS LAST, title ASC NULLS LAST,
                                            page, pos) AS rnk
      FROM records)
WHERE rnk <= 5
