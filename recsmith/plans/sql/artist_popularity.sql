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
cat_text AS (
  SELECT list_aggregate(
           list_transform(range(octet_length(line)),
                          lambda i: chr(CAST(('0x' || substr(hex(line), 2 * i + 1, 2)) AS INTEGER))),
           'string_agg', '') AS t
  FROM artist_lines
),
catalog AS (
  SELECT CASE WHEN strpos(coalesce(t, ''), chr(9)) > 0 THEN split_part(t, chr(9), 1) ELSE coalesce(t, '') END AS id,
         CASE WHEN strpos(coalesce(t, ''), chr(9)) > 0 THEN substr(t, strpos(t, chr(9)) + 1) ELSE coalesce(t, '') END AS name
  FROM cat_text
),
numeric_catalog AS (
  SELECT id, name, CAST(trim(id, ' ') AS BIGINT) AS artist FROM catalog
  WHERE regexp_full_match(trim(id, ' '), '-?[0-9]+') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL
),
per_artist AS (
  SELECT artist, sum(CAST("count" AS DOUBLE)) AS plays, count(DISTINCT "user") AS listeners, count(*) AS lines
  FROM plays GROUP BY artist
),
names AS (SELECT artist, min(name) AS name FROM numeric_catalog GROUP BY artist)
SELECT p.artist, p.plays, p.listeners, p.lines, n.name,
       row_number() OVER (ORDER BY p.plays DESC, p.artist) AS rank
FROM per_artist p LEFT JOIN names n ON p.artist = n.artist
