WITH texts AS (SELECT line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM movie_docs),
docs AS (SELECT line, CASE WHEN json_valid(t) AND t LIKE '{%' THEN CAST(t AS JSON) END AS j FROM texts),
keyed AS (
  SELECT line, j, TRY_CAST(j->>'$.movieId' AS BIGINT) AS movie, TRY_CAST(j->>'$.updated' AS BIGINT) AS updated
  FROM docs WHERE regexp_full_match(j->>'$.movieId', '-?[0-9]+')
),
current AS (
  SELECT * FROM keyed WHERE movie IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie ORDER BY updated DESC NULLS LAST, line DESC) = 1
)
SELECT movie, j->>'$.title' AS title, CAST(j->>'$.year' AS INTEGER) AS "year",
       CASE WHEN json_type(j, '$.genres') = 'ARRAY' THEN CAST(j->'$.genres' AS VARCHAR[]) END AS genres,
       coalesce(list_transform(
         list_filter(CAST(CASE WHEN json_type(j, '$.credits') = 'ARRAY' THEN j->'$.credits' END AS JSON[]), lambda c: c->>'$.role' = 'director'),
         lambda c: c->>'$.name'), []) AS directors
FROM current
