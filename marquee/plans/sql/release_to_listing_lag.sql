-- Days from a movie's most frequent valid release date (ties: earliest) to its first now_playing run day.
WITH apps AS (
  SELECT feed, run_date, r.id AS id,
         CASE WHEN regexp_matches(r.release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(r.release_date, '%Y-%m-%d') AS DATE) END AS d
  FROM (SELECT feed, run_date, unnest(results) AS r FROM listing_pages)
), release AS (
  SELECT id, d AS release_date FROM (
    SELECT id, d, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, d ASC) AS k
    FROM apps WHERE d IS NOT NULL GROUP BY id, d) WHERE k = 1
), listed AS (
  SELECT id, min(run_date) AS first_listed FROM apps
  WHERE feed = 'now_playing' AND id IS NOT NULL GROUP BY id
)
SELECT r.id, r.release_date, l.first_listed,
       CAST(l.first_listed - r.release_date AS INTEGER) AS lag_days
FROM release r JOIN listed l ON r.id = l.id
