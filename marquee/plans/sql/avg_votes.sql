-- Title and vote of every record in each now_playing snapshot's top-250 popularity cut.
WITH records AS (
  SELECT snapshot_id, page, pos - 1 AS pos, r.popularity, r.title, r.vote_average
  FROM (SELECT snapshot_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS pos
        FROM listing_pages WHERE feed = 'now_playing')
), cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                 ORDER BY coalesce(popularity, 0.0) DESC, page, pos) AS rnk
    FROM records) WHERE rnk <= 250
)
SELECT snapshot_id, title, vote_average FROM cut
