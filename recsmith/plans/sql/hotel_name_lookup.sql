WITH names AS (
  SELECT CAST(HotelInfo.HotelID AS BIGINT) AS hid, HotelInfo."Name" AS hotel_name FROM hotel_docs
  WHERE regexp_full_match(HotelInfo.HotelID, '-?[0-9]+') AND TRY_CAST(HotelInfo.HotelID AS BIGINT) IS NOT NULL
)
SELECT r.id, r.offering_id, n.hotel_name FROM hotel_reviews r LEFT JOIN names n ON r.offering_id = n.hid
