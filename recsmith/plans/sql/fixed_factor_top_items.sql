WITH m AS (
  SELECT line,
         regexp_extract(line, '^(-?[0-9]+)::(-?[0-9]+)::([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))::(-?[0-9]+)(?:::)*$',
                        ['u', 'm', 'r', 't']) AS p,
         regexp_full_match(line, '^(-?[0-9]+)::(-?[0-9]+)::([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))::(-?[0-9]+)(?:::)*$') AS ok
  FROM rating_lines
),
strict AS (
  SELECT TRY_CAST(p.u AS BIGINT) AS "user", TRY_CAST(p.m AS BIGINT) AS movie,
         CAST(p.r AS FLOAT) AS rating, TRY_CAST(p.t AS BIGINT) AS ts
  FROM m
  WHERE ok AND TRY_CAST(p.u AS BIGINT) IS NOT NULL AND TRY_CAST(p.m AS BIGINT) IS NOT NULL
    AND TRY_CAST(p.t AS BIGINT) IS NOT NULL AND isfinite(CAST(p.r AS DOUBLE))
),
users AS (SELECT DISTINCT "user" FROM strict),
movies AS (SELECT DISTINCT movie FROM strict),
scored AS (
  SELECT "user", movie, (("user" % 17 + 17) % 17 - 8) / 4.0 * ((movie % 101 + 101) % 101 - 50) / 64.0 + (("user" % 19 + 19) % 19 - 9) / 4.0 * ((((movie % 103 + 103) % 103) * 7) % 103 - 51) / 64.0 AS score
  FROM users CROSS JOIN movies
)
SELECT "user", CAST(rank AS INTEGER) AS rank, movie, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, movie) AS rank FROM scored
) WHERE rank <= 10
