-- One row per record and element of its genre_ids, with both 0-based positions.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.id, r.genre_ids
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages)
)
SELECT snapshot_id, page, CAST(pos AS INTEGER) AS pos, id, CAST(gpos - 1 AS INTEGER) AS genre_pos, genre_id
FROM (SELECT snapshot_id, page, pos, id, unnest(genre_ids) AS genre_id,
             generate_subscripts(genre_ids, 1) AS gpos FROM records)
