WITH items AS (SELECT userID, unnest(recommendations).itemID AS itemID FROM hotel_recs),
names AS (
  SELECT CAST(HotelInfo.HotelID AS BIGINT) AS itemID, HotelInfo."Name" AS itemName FROM hotel_docs
  WHERE regexp_full_match(HotelInfo.HotelID, '-?[0-9]+') AND TRY_CAST(HotelInfo.HotelID AS BIGINT) IS NOT NULL
)
SELECT u.Author, i.userID, n.itemName, i.itemID
FROM items i JOIN hotel_users u ON u.userID = i.userID JOIN names n ON n.itemID = i.itemID
