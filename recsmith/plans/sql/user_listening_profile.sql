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
pairs AS (SELECT "user", artist, count(*) AS lines, sum(CAST("count" AS DOUBLE)) AS plays FROM plays GROUP BY ALL),
top AS (
  SELECT "user", artist AS top_artist FROM (
    SELECT "user", artist, row_number() OVER (PARTITION BY "user" ORDER BY plays DESC, artist) AS rn FROM pairs
  ) WHERE rn = 1
)
SELECT p."user", sum(lines) AS lines, sum(plays) AS total, count(*) AS n_artists, any_value(t.top_artist) AS top_artist
FROM pairs p JOIN top t ON p."user" = t."user" GROUP BY p."user"
