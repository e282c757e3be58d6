-- Missing, extra, repeated and inconsistent pages of every snapshot.
WITH per_page AS (
  SELECT snapshot_id, page, max(feed) AS feed, count(*) AS n_rows,
         list_distinct(list(total_pages)) AS totals
  FROM listing_pages GROUP BY snapshot_id, page
), snap AS (
  SELECT snapshot_id, max(feed) AS feed,
         max(CASE WHEN page = 1 THEN totals[1] END) AS total_pages,
         count(*) AS pages_present,
         list_sort(list(page)) AS present,
         list_sort(list(page) FILTER (WHERE n_rows > 1)) AS repeated_pages,
         list(struct_pack(page := page, totals := totals)) AS page_totals
  FROM per_page GROUP BY snapshot_id
)
SELECT snapshot_id, feed, total_pages, pages_present,
       CASE WHEN total_pages IS NOT NULL THEN
         list_filter(generate_series(1, greatest(total_pages, 1)),
                     lambda p: NOT list_contains(present, p)) END AS missing_pages,
       CASE WHEN total_pages IS NOT NULL THEN
         list_filter(present, lambda p: p > greatest(total_pages, 1)) END AS extra_pages,
       coalesce(repeated_pages, []) AS repeated_pages,
       CASE WHEN total_pages IS NOT NULL THEN
         list_sort(list_transform(
           list_filter(page_totals,
                       lambda x: len(list_filter(x.totals, lambda v: v IS DISTINCT FROM total_pages)) > 0),
           lambda x: x.page)) END AS stale_pages
FROM snap
