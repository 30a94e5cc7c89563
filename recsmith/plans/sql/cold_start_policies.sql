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
s AS (SELECT "user", movie, CAST(('0x' || substr(md5(concat('42:', "user", ':', movie)), 1, 8)) AS BIGINT) % 10000 < 8000 AS is_train FROM strict),
ku AS (SELECT DISTINCT "user" FROM s WHERE is_train),
km AS (SELECT DISTINCT movie FROM s WHERE is_train),
pairs AS (SELECT DISTINCT "user", movie FROM s WHERE NOT is_train),
flagged AS (
  SELECT p."user", p.movie, (ku."user" IS NOT NULL AND km.movie IS NOT NULL) AS known
  FROM pairs p LEFT JOIN ku ON p."user" = ku."user" LEFT JOIN km ON p.movie = km.movie
),
scored AS (
  SELECT "user", movie, known,
         CASE WHEN known THEN (("user" % 17 + 17) % 17 - 8) / 4.0 * ((movie % 101 + 101) % 101 - 50) / 64.0 + (("user" % 19 + 19) % 19 - 9) / 4.0 * ((((movie % 103 + 103) % 103) * 7) % 103 - 51) / 64.0
              ELSE CAST('NaN' AS DOUBLE) END AS prediction
  FROM flagged
)
SELECT "user", movie, 'nan' AS policy, prediction FROM scored
UNION ALL
SELECT "user", movie, 'drop' AS policy, prediction FROM scored WHERE known
