-- The five best-rated records of each now_playing snapshot's top-250 popularity cut.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.popularity, r.title, r.vote_average, r.release_date
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages WHERE feed = 'now_playing')
), cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                 ORDER BY coalesce(popularity, 0.0) DESC, page, pos) AS rnk
    FROM records) WHERE rnk <= 250
), dated AS (
  SELECT snapshot_id, title, vote_average,
         CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date
  FROM cut
)
SELECT snapshot_id, movie_title, release_date, vote_average FROM (
  SELECT snapshot_id, title AS movie_title, release_date, CAST(vote_average AS DOUBLE) AS vote_average,
         row_number() OVER (PARTITION BY snapshot_id
                            ORDER BY vote_average DESC NULLS LAST, title ASC NULLS LAST,
                                     release_date ASC NULLS LAST) AS best
  FROM dated) WHERE best <= 5
