-- Records per feed in half-point vote buckets; NULL votes form a NULL bucket.
SELECT feed, CAST(floor(r.vote_average * 2) / 2 AS DOUBLE) AS bucket, count(*) AS records
FROM (SELECT feed, unnest(results) AS r FROM listing_pages)
GROUP BY ALL
