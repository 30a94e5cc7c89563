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
s AS (
  SELECT "user", artist, "count",
         CAST(CAST(('0x' || substr(md5(concat('7:', "user", ':', artist)), 1, 8)) AS BIGINT) % 10000 AS INTEGER) AS bucket
  FROM plays
)
SELECT * FROM s WHERE bucket < 1
