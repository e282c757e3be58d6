-- Page loads whose UTC load day is later than their run day.
SELECT snapshot_id, page, loaded_at, max(dataset) AS dataset, max(feed) AS feed,
       max(run_date) AS run_date,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - max(run_date) AS INTEGER) AS days_late
FROM listing_pages
WHERE CAST(timezone('UTC', loaded_at) AS DATE) > run_date
GROUP BY snapshot_id, page, loaded_at
