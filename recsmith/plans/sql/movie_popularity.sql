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
latest AS (
  SELECT "user", movie, arg_max(rating, struct_pack(ts := ts, rating := rating)) AS rating, count(*) AS n_versions
  FROM strict GROUP BY "user", movie
),
per_movie AS (
  SELECT movie, count(*) AS raters, avg(CAST(rating AS DOUBLE)) AS mean_rating, sum(n_versions) AS n_versions
  FROM latest GROUP BY movie
)
SELECT movie, raters, mean_rating, CAST(n_versions AS BIGINT) AS n_versions,
       row_number() OVER (ORDER BY raters DESC, movie) AS rank
FROM per_movie
