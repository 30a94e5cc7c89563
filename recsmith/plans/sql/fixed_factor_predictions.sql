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
fixed AS (
  SELECT s.*,
         ((s."user" % 17 + 17) % 17 - 8) / 4.0 AS u0, ((s."user" % 19 + 19) % 19 - 9) / 4.0 AS u1,
         ((s.movie % 101 + 101) % 101 - 50) / 64.0 AS m0, ((((s.movie % 103 + 103) % 103) * 7) % 103 - 51) / 64.0 AS m1
  FROM strict s
)
SELECT DISTINCT "user", movie, u0 * m0 + u1 * m1 AS prediction FROM fixed
