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
cells AS (SELECT "user", movie, r, ((movie % 101 + 101) % 101 - 50) / 64.0 AS v0, ((((movie % 103 + 103) % 103) * 7) % 103 - 51) / 64.0 AS v1 FROM latest),
sums AS (
  SELECT "user", count(*) AS n, sum(v0 * v0) + 0.01 * count(*) AS d00, sum(v0 * v1) AS s01,
         sum(v1 * v1) + 0.01 * count(*) AS d11, sum(r * v0) AS b0, sum(r * v1) AS b1
  FROM cells GROUP BY "user"
),
f AS (
  SELECT "user", (d11 * b0 - s01 * b1) / (d00 * d11 - s01 * s01) AS f0,
         (d00 * b1 - s01 * b0) / (d00 * d11 - s01 * s01) AS f1 FROM sums
)
SELECT count(*) AS n_cells, sqrt(avg(power(c.r - (f.f0 * c.v0 + f.f1 * c.v1), 2))) AS rmse
FROM cells c JOIN f USING ("user")
