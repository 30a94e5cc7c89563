WITH m AS (
  SELECT regexp_extract(line, '^(-?[0-9]+)::(-?[0-9]+)::([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))(?:::.*)?$',
                        ['u', 'm', 'r']) AS p,
         regexp_full_match(line, '^(-?[0-9]+)::(-?[0-9]+)::([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))(?:::.*)?$') AS ok
  FROM rating_lines
),
loose AS (
  SELECT TRY_CAST(p.u AS BIGINT) AS "user", TRY_CAST(p.m AS BIGINT) AS movie, CAST(p.r AS DOUBLE) AS rating
  FROM m
  WHERE ok AND TRY_CAST(p.u AS BIGINT) IS NOT NULL AND TRY_CAST(p.m AS BIGINT) IS NOT NULL
    AND isfinite(CAST(p.r AS DOUBLE))
)
SELECT "user", movie, rating - 2.5 AS centred, CASE WHEN rating - 2.5 > 0 THEN 1.0 ELSE 0.0 END AS "binary" FROM loose
