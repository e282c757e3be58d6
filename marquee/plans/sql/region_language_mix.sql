-- now_playing records and distinct movies per region and original language.
SELECT region, r.original_language AS original_language, count(*) AS records,
       count(DISTINCT r.id) AS movies
FROM (SELECT region, unnest(results) AS r FROM listing_pages WHERE feed = 'now_playing')
GROUP BY ALL
