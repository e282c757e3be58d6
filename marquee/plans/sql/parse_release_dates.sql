-- Every distinct raw release-date text with its strict date and month label.
WITH raw AS (
  SELECT DISTINCT r.release_date AS raw FROM (SELECT unnest(results) AS r FROM listing_pages)
), parsed AS (
  SELECT raw, CASE WHEN regexp_matches(raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(raw, '%Y-%m-%d') AS DATE) END AS release_date
  FROM raw
)
SELECT raw, release_date, strftime(release_date, '%b %Y') AS release_month FROM parsed
