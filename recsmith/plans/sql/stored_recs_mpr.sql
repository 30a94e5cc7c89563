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
lists AS (
  SELECT userid, coalesce(list_filter(list_transform(recommendations, lambda e: e.singerid), lambda x: x IS NOT NULL), []::BIGINT[]) AS items
  FROM artist_recs
),
pairs AS (
  SELECT "user", artist, sum(CAST("count" AS DOUBLE)) AS plays FROM plays
  WHERE "user" IN (SELECT userid FROM lists) GROUP BY ALL
),
scored AS (
  SELECT p.*, CASE WHEN coalesce(list_position(l.items, p.artist), 0) = 0 THEN 1.0
                   ELSE (list_position(l.items, p.artist) - 1) / len(l.items) END AS pct
  FROM pairs p JOIN lists l ON l.userid = p."user"
)
SELECT avg(pct) AS mpr,
       sum(CASE WHEN plays > 0 THEN plays * pct END) / sum(CASE WHEN plays > 0 THEN plays END) AS mpr_weighted,
       count(*) AS n_pairs
FROM scored
