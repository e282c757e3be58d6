-- Records holding each unordered pair of two different genre ids (distinct, non-NULL ids per record).
WITH sets AS (
  SELECT row_number() OVER () AS rec,
         list_distinct(list_filter(r.genre_ids, lambda g: g IS NOT NULL)) AS g
  FROM (SELECT unnest(results) AS r FROM listing_pages)
), members AS (
  SELECT rec, unnest(g) AS genre_id FROM sets
)
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS records
FROM members a JOIN members b ON a.rec = b.rec AND a.genre_id < b.genre_id
GROUP BY ALL
