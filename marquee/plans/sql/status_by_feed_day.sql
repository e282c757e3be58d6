-- Replies and distinct requested (snapshot_id, page) pairs per feed, UTC fetch day and status.
SELECT feed, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, status, count(*) AS replies,
       count(DISTINCT struct_pack(s := snapshot_id, p := page)) AS pages
FROM page_responses GROUP BY ALL
