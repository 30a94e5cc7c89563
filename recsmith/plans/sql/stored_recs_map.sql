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
users AS (SELECT userid, list_distinct_ordered FROM (
  SELECT userid, list_filter(items, lambda x, i: list_position(items, x) = i) AS list_distinct_ordered FROM lists
) WHERE userid IN (SELECT "user" FROM plays)),
rel AS (SELECT DISTINCT "user", artist FROM plays WHERE "count" > 0),
nrel AS (SELECT "user", count(*) AS n FROM rel GROUP BY "user"),
pos AS (
  SELECT u.userid, g.pos, g.item, (r.artist IS NOT NULL) AS hit
  FROM users u, LATERAL (SELECT unnest(u.list_distinct_ordered) AS item, unnest(range(1, len(u.list_distinct_ordered) + 1)) AS pos) g
  LEFT JOIN rel r ON r."user" = u.userid AND r.artist = g.item
),
per_user AS (
  SELECT u.userid, coalesce(nr.n, 0) AS n_rel,
         coalesce((SELECT sum(CASE WHEN hit AND pos <= 1 THEN 1 ELSE 0 END) FROM pos p WHERE p.userid = u.userid), 0) AS h1,
         coalesce((SELECT sum(CASE WHEN hit AND pos <= 3 THEN 1 ELSE 0 END) FROM pos p WHERE p.userid = u.userid), 0) AS h3,
         coalesce((SELECT sum(CASE WHEN hit AND pos <= 5 THEN 1 ELSE 0 END) FROM pos p WHERE p.userid = u.userid), 0) AS h5,
         coalesce((SELECT sum(CASE WHEN hit AND pos <= 1 THEN 1.0 / log2(pos + 1) ELSE 0 END) FROM pos p WHERE p.userid = u.userid), 0) AS d1,
         coalesce((SELECT sum(CASE WHEN hit AND pos <= 3 THEN 1.0 / log2(pos + 1) ELSE 0 END) FROM pos p WHERE p.userid = u.userid), 0) AS d3,
         coalesce((SELECT sum(CASE WHEN hit AND pos <= 5 THEN 1.0 / log2(pos + 1) ELSE 0 END) FROM pos p WHERE p.userid = u.userid), 0) AS d5,
         coalesce((SELECT sum(CASE WHEN hit THEN (SELECT count(*) FROM pos q WHERE q.userid = p.userid AND q.hit AND q.pos <= p.pos) / pos ELSE 0 END)
                   FROM pos p WHERE p.userid = u.userid), 0) AS ap_sum
  FROM users u LEFT JOIN nrel nr ON nr."user" = u.userid
),
idcg AS (
  SELECT *,
    (SELECT sum(1.0 / log2(p + 1)) FROM range(1, least(1, n_rel) + 1) t(p)) AS i1,
    (SELECT sum(1.0 / log2(p + 1)) FROM range(1, least(3, n_rel) + 1) t(p)) AS i3,
    (SELECT sum(1.0 / log2(p + 1)) FROM range(1, least(5, n_rel) + 1) t(p)) AS i5
  FROM per_user
)
SELECT avg(CASE WHEN n_rel > 0 THEN ap_sum / n_rel ELSE 0 END) AS map, count(*) AS n_users FROM idcg
