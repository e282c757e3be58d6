-- Records per release month and year in each now_playing snapshot's top-250 popularity cut.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.popularity, r.release_date
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages WHERE feed = 'now_playing')
), cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                 ORDER BY coalesce(popularity, 0.0) DESC, page, pos) AS rnk
    FROM records) WHERE rnk <= 250
)
SELECT snapshot_id,
       strftime(CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END, '%b %Y')
         AS release_month,
       count(*) AS movie_count
FROM cut GROUP BY ALL
