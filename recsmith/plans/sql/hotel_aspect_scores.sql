WITH ranked_docs AS (
  SELECT HotelInfo.HotelID AS HotelID, Reviews, coalesce(len(Reviews), 0) AS n,
         coalesce(list_transform(Reviews, lambda r: list_filter([r.ReviewID], lambda i: i IS NOT NULL)), []) AS ids  -- a missing id sorts first
  FROM hotel_docs
),
kept AS (SELECT HotelID, arg_min(Reviews, (-n, ids)) AS Reviews FROM ranked_docs GROUP BY HotelID),
crawled AS (
  SELECT CASE WHEN regexp_full_match(HotelID, '-?[0-9]+') THEN TRY_CAST(HotelID AS BIGINT) END AS hotel, unnest(Reviews).Ratings AS r
  FROM kept
),
dump AS (SELECT id, any_value(offering_id) AS hotel, any_value(ratings) AS r FROM hotel_reviews GROUP BY id),
texts AS (
  SELECT hotel, unnest(['overall', 'value', 'rooms', 'location', 'cleanliness', 'service']) AS aspect,
         trim(unnest([r.Overall, r."Value", r.Rooms, r.Location, r.Cleanliness, r.Service]), ' ') AS t
  FROM crawled
),
scores AS (
  SELECT hotel, aspect, 1 AS doc, CASE WHEN regexp_full_match(t, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS score
  FROM texts
  UNION ALL
  SELECT hotel, unnest(['overall', 'value', 'rooms', 'location', 'cleanliness', 'service']), 0,
         unnest([r.overall, r."value", r.rooms, r.location, r.cleanliness, r.service])
  FROM dump
)
SELECT hotel, aspect, CAST(sum(doc) AS BIGINT) AS n_docs, CAST(sum(1 - doc) AS BIGINT) AS n_dump, avg(score) AS mean_score
FROM scores WHERE hotel IS NOT NULL AND score BETWEEN 1 AND 5
GROUP BY hotel, aspect
