-- Movies found at two or more distinct positions of one snapshot, with their pages.
WITH positions AS (
  SELECT DISTINCT snapshot_id, page, pos, r.id AS id
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages)
)
SELECT snapshot_id, id, count(*) AS occurrences, list_sort(list_distinct(list(page))) AS pages
FROM positions GROUP BY snapshot_id, id HAVING count(*) >= 2
