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
  SELECT "user", movie, CAST(arg_max(rating, struct_pack(ts := ts, rating := rating)) AS DOUBLE) AS r
  FROM strict GROUP BY "user", movie
),
u0 AS (SELECT DISTINCT "user", (("user" % 17 + 17) % 17 - 8) / 4.0 AS f0, (("user" % 19 + 19) % 19 - 9) / 4.0 AS f1 FROM latest),
m1 AS (
  SELECT movie, (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c.movie, sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN u0 v ON v."user" = c."user" GROUP BY c.movie
  )
),
u1 AS (
  SELECT "user", (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c."user", sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN m1 v ON v.movie = c.movie GROUP BY c."user"
  )
),
m2 AS (
  SELECT movie, (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c.movie, sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN u1 v ON v."user" = c."user" GROUP BY c.movie
  )
),
u2 AS (
  SELECT "user", (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c."user", sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN m2 v ON v.movie = c.movie GROUP BY c."user"
  )
),
m3 AS (
  SELECT movie, (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c.movie, sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN u2 v ON v."user" = c."user" GROUP BY c.movie
  )
),
u3 AS (
  SELECT "user", (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c."user", sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN m3 v ON v.movie = c.movie GROUP BY c."user"
  )
),
m4 AS (
  SELECT movie, (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c.movie, sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN u3 v ON v."user" = c."user" GROUP BY c.movie
  )
),
u4 AS (
  SELECT "user", (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c."user", sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN m4 v ON v.movie = c.movie GROUP BY c."user"
  )
),
m5 AS (
  SELECT movie, (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c.movie, sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN u4 v ON v."user" = c."user" GROUP BY c.movie
  )
),
u5 AS (
  SELECT "user", (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0, (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1
  FROM (
    SELECT c."user", sum(v.f0 * v.f0) + 0.01 * count(*) AS d00, sum(v.f0 * v.f1) AS s01,
           sum(v.f1 * v.f1) + 0.01 * count(*) AS d11, sum(c.r * v.f0) AS b0, sum(c.r * v.f1) AS b1
    FROM latest c JOIN m5 v ON v.movie = c.movie GROUP BY c."user"
  )
)
SELECT 1 AS round, sqrt(avg(power(c.r - (u.f0 * m.f0 + u.f1 * m.f1), 2))) AS rmse
FROM latest c JOIN u1 u ON u."user" = c."user" JOIN m1 m ON m.movie = c.movie
UNION ALL
SELECT 2 AS round, sqrt(avg(power(c.r - (u.f0 * m.f0 + u.f1 * m.f1), 2))) AS rmse
FROM latest c JOIN u2 u ON u."user" = c."user" JOIN m2 m ON m.movie = c.movie
UNION ALL
SELECT 3 AS round, sqrt(avg(power(c.r - (u.f0 * m.f0 + u.f1 * m.f1), 2))) AS rmse
FROM latest c JOIN u3 u ON u."user" = c."user" JOIN m3 m ON m.movie = c.movie
UNION ALL
SELECT 4 AS round, sqrt(avg(power(c.r - (u.f0 * m.f0 + u.f1 * m.f1), 2))) AS rmse
FROM latest c JOIN u4 u ON u."user" = c."user" JOIN m4 m ON m.movie = c.movie
UNION ALL
SELECT 5 AS round, sqrt(avg(power(c.r - (u.f0 * m.f0 + u.f1 * m.f1), 2))) AS rmse
FROM latest c JOIN u5 u ON u."user" = c."user" JOIN m5 m ON m.movie = c.movie
