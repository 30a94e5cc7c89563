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
rel AS (SELECT "user", list_sort(list(DISTINCT artist)) AS relevant FROM plays WHERE "count" > 0 GROUP BY "user")
SELECT l.userid, l.items AS ranked, coalesce(r.relevant, []::BIGINT[]) AS relevant
FROM lists l LEFT JOIN rel r ON l.userid = r."user"
WHERE l.userid IN (SELECT "user" FROM plays)
