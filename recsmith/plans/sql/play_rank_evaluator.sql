WITH pm AS (
  SELECT regexp_extract(line, '^(-?[0-9]+) (-?[0-9]+) ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?: )*$', ['u', 'a', 'c']) AS p,
         regexp_full_match(line, '^(-?[0-9]+) (-?[0-9]+) ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?: )*$') AS ok
  FROM play_lines
),
plays AS (
  SELECT TRY_CAST(p.u AS BIGINT) AS "user", TRY_CAST(p.a AS BIGINT) AS artist, CAST(p.c AS FLOAT) AS "count"
  FROM pm
  WHERE ok AND TRY_CAST(p.u AS BIGINT) IS NOT NULL AND TRY_CAST(p.a AS BIGINT) IS NOT NULL
    AND isfinite(CAST(p.c AS DOUBLE))
),
pairs AS (
  SELECT "user", artist, sum(CAST("count" AS DOUBLE)) AS plays,
         (("user" % 17 + 17) % 17 - 8) / 4.0 * ((artist % 101 + 101) % 101 - 50) / 64.0 + (("user" % 19 + 19) % 19 - 9) / 4.0 * ((((artist % 103 + 103) % 103) * 7) % 103 - 51) / 64.0 AS prediction
  FROM plays GROUP BY "user", artist
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY prediction DESC, artist) AS rk,
         least(count(*) OVER (PARTITION BY "user"), 5) AS len
  FROM pairs
),
scored AS (SELECT *, CASE WHEN rk <= 5 THEN (rk - 1) / len ELSE 1.0 END AS pct FROM ranked)
SELECT avg(pct) AS mpr,
       sum(CASE WHEN plays > 0 THEN plays * pct END) / sum(CASE WHEN plays > 0 THEN plays END) AS mpr_weighted,
       count(*) AS n_rows
FROM scored
