WITH reviews AS (
  SELECT id, any_value(offering_id) AS hotel, any_value(text) AS text
  FROM hotel_reviews WHERE offering_id IS NOT NULL AND text IS NOT NULL GROUP BY id
),
said AS (SELECT DISTINCT id, hotel, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM reviews),
counts AS (SELECT hotel, word, count(*) AS c FROM said GROUP BY ALL),
cells AS (
  SELECT hotel, word, c, n, sum(c) OVER (PARTITION BY word) AS t, (SELECT count(*) FROM reviews) AS total
  FROM counts JOIN (SELECT hotel, count(*) AS n FROM reviews GROUP BY hotel) USING (hotel)
),
terms AS (
  SELECT hotel, word, c, list_transform(
           [[c, n, t], [n - c, n, total - t], [t - c, total - n, t], [total - n - t + c, total - n, total - t]],
           lambda g: CASE WHEN g[1] > 0 THEN g[1] * ln(g[1] / (g[2]::DOUBLE * g[3] / total)) ELSE 0 END) AS parts
  FROM cells WHERE c * total > t * n
),
scored AS (SELECT hotel, word, c, 2 * (parts[1] + parts[2] + parts[3] + parts[4]) AS score FROM terms)
SELECT hotel, CAST(row_number() OVER best AS INTEGER) AS rank, word, c AS n_with, score
FROM scored
WINDOW best AS (PARTITION BY hotel ORDER BY score DESC, word)
QUALIFY row_number() OVER best <= 10
