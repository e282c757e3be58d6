-- One row per entry of every genre lookup envelope.
SELECT list_id, language, fetched_at, CAST(pos - 1 AS INTEGER) AS pos, g.id AS genre_id, g.name AS name
FROM (SELECT list_id, language, fetched_at, unnest(genres) AS g, generate_subscripts(genres, 1) AS pos
      FROM genre_lists)
