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
SELECT r.Author AS Author, count(*) AS n_reviews, count(DISTINCT HotelID) AS n_hotels,
       min(CASE WHEN regexp_full_match(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$') THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 3), list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], regexp_extract(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 1)), CAST(regexp_extract(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 2) AS INTEGER)) AS DATE) END) AS first_date, max(CASE WHEN regexp_full_match(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$') THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 3), list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], regexp_extract(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 1)), CAST(regexp_extract(r.Date, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 2) AS INTEGER)) AS DATE) END) AS last_date
FROM kept_flat WHERE r.Author IS NOT NULL GROUP BY r.Author
