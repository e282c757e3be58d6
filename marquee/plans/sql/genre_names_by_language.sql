-- Distinct non-NULL names of every genre id in the latest non-NULL genre list of each language.
WITH latest AS (
  SELECT language, list_id, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY fetched_at DESC, list_id DESC) AS k
    FROM genre_lists WHERE genres IS NOT NULL) WHERE k = 1
), entries AS (
  SELECT language, list_id, g.id AS genre_id, g.name AS name
  FROM (SELECT language, list_id, unnest(genres) AS g FROM latest)
)
SELECT language, genre_id, max(list_id) AS list_id,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS names
FROM entries GROUP BY language, genre_id
