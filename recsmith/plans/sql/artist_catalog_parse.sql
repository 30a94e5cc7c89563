WITH cat_text AS (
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
)
SELECT id, name FROM catalog
