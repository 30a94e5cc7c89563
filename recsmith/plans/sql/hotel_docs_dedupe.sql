WITH ranked_docs AS (
  SELECT HotelInfo, Reviews, coalesce(len(Reviews), 0) AS n,
         coalesce(list_transform(Reviews, lambda r: list_filter([r.ReviewID], lambda i: i IS NOT NULL)), []) AS ids  -- a missing id sorts first
  FROM hotel_docs
),
kept AS (
  SELECT HotelInfo.HotelID AS HotelID, arg_min(HotelInfo, (-n, ids)) AS info,
         arg_min(Reviews, (-n, ids)) AS Reviews, max(n) AS n_reviews
  FROM ranked_docs GROUP BY HotelInfo.HotelID
),
kept_flat AS (SELECT HotelID, info."Name" AS hotel_name, n_reviews, unnest(Reviews) AS r FROM kept)
SELECT HotelID, info."Name" AS "Name", info.Price AS Price, info.Address AS Address, CAST(n_reviews AS INTEGER) AS n_reviews
FROM kept
