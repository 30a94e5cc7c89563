WITH texts AS (SELECT line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM movie_docs),
docs AS (SELECT line, CASE WHEN json_valid(t) AND t LIKE '{%' THEN CAST(t AS JSON) END AS j FROM texts),
keyed AS (
  SELECT line, j, TRY_CAST(j->>'$.movieId' AS BIGINT) AS movie, TRY_CAST(j->>'$.updated' AS BIGINT) AS updated
  FROM docs WHERE regexp_full_match(j->>'$.movieId', '-?[0-9]+')
),
current AS (
  SELECT * FROM keyed WHERE movie IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie ORDER BY updated DESC NULLS LAST, line DESC) = 1
),
traits AS (
  SELECT movie, {'role': NULL, 'name': unnest(CAST(j->'$.genres' AS VARCHAR[]))} AS trait
  FROM current WHERE json_type(j, '$.genres') = 'ARRAY'
  UNION
  SELECT movie, {'role': c->>'$.role', 'name': c->>'$.name'}
  FROM (SELECT movie, unnest(CAST(j->'$.credits' AS JSON[])) AS c FROM current WHERE json_type(j, '$.credits') = 'ARRAY')
),
weights AS (
  SELECT trait, pow(ln(1 + (SELECT count(DISTINCT movie) FROM traits) / count(*)), 2) AS w FROM traits GROUP BY trait
),
weighed AS (SELECT movie, CAST(trait AS VARCHAR) AS trait, w FROM traits JOIN weights USING (trait)),
sizes AS (SELECT movie, sum(w) AS size FROM weighed GROUP BY movie),
pairs AS (
  SELECT a.movie, b.movie AS "similar", sum(a.w) AS shared
  FROM weighed a JOIN weighed b ON a.trait = b.trait AND a.movie <> b.movie GROUP BY ALL
),
scored AS (
  SELECT p.movie, p."similar", round(shared / sqrt(a.size * b.size), 6) AS score
  FROM pairs p JOIN sizes a ON a.movie = p.movie JOIN sizes b ON b.movie = p."similar"
),
best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie ORDER BY score DESC, "similar") AS INTEGER) AS rank FROM scored
)
SELECT best.movie, rank, "similar", c.j->>'$.title' AS similar_title, score
FROM best JOIN current c ON c.movie = best."similar"
WHERE rank <= 10
