WITH flat AS (
  SELECT HotelInfo.HotelID AS HotelID, HotelInfo."Name" AS hotel_name,
         unnest(range(len(Reviews))) AS pos, unnest(Reviews) AS r
  FROM hotel_docs
)
SELECT HotelID, hotel_name, CAST(pos AS INTEGER) AS pos, r.ReviewID AS ReviewID, r.Author AS Author,
       r.AuthorLocation AS AuthorLocation, r.Date AS Date, r."Content" AS "Content", r.Ratings.Overall AS Overall
FROM flat
