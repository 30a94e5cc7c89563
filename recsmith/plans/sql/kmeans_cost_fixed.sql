WITH m AS (
  SELECT line, regexp_full_match(line, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)((?: [0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)*)(?: )*$') AS shape,
         regexp_extract(line, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)((?: [0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)*)(?: )*$', 1) AS label_text,
         regexp_extract_all(regexp_extract(line, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)((?: [0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)*)(?: )*$', 2), '[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AS pairs
  FROM point_lines
),
p AS (
  SELECT line, shape, label_text,
         list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM m
),
points AS (
  SELECT CAST(label_text AS DOUBLE) AS label,
         list_transform(range(1, 9), lambda i: coalesce(vals[list_position(idx, i)], 0.0)) AS features
  FROM p
  WHERE shape AND isfinite(TRY_CAST(label_text AS DOUBLE))
    AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND 8)) IS NOT FALSE
    AND list_bool_and(list_transform(vals, lambda v: v IS NOT NULL AND isfinite(v))) IS NOT FALSE
    AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)
),
d AS (
  SELECT list_transform(range(6), lambda j: list_sum(list_transform(features, lambda x: (x - 2 * j) * (x - 2 * j)))) AS dist
  FROM points
),
a AS (SELECT list_position(dist, list_min(dist)) - 1 AS cluster, list_min(dist) AS cost FROM d)
SELECT CAST(c.j AS INTEGER) AS cluster, count(a.cluster) AS n_points, coalesce(sum(a.cost), 0.0) AS cost
FROM range(6) c(j) LEFT JOIN a ON a.cluster = c.j GROUP BY c.j
