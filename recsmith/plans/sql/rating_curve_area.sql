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
pts AS (SELECT DISTINCT "user", ts, movie, rating FROM strict),
ordered AS (
  SELECT "user", ts, CAST(rating AS DOUBLE) AS y,
         lead(ts) OVER (PARTITION BY "user" ORDER BY ts, movie, rating) AS ts2,
         CAST(lead(rating) OVER (PARTITION BY "user" ORDER BY ts, movie, rating) AS DOUBLE) AS y2
  FROM pts
)
SELECT "user", count(*) AS n_points,
       coalesce(sum(CASE WHEN ts2 IS NOT NULL THEN CAST(ts2 - ts AS DOUBLE) * (y + y2) / 2 END), 0.0) AS area
FROM ordered GROUP BY "user"
