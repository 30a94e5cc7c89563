WITH flat AS (
  SELECT HotelInfo.HotelID AS HotelID, HotelInfo."Name" AS hotel_name,
         unnest(range(len(Reviews))) AS pos, unnest(Reviews) AS r
  FROM hotel_docs
),
authors AS (SELECT DISTINCT r.Author AS Author FROM flat WHERE r.Author IS NOT NULL)
SELECT Author, row_number() OVER (ORDER BY Author) - 1 AS userId FROM authors
