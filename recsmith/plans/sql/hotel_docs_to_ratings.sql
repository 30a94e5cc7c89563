WITH flat AS (
  SELECT HotelInfo.HotelID AS HotelID, HotelInfo."Name" AS hotel_name,
         unnest(range(len(Reviews))) AS pos, unnest(Reviews) AS r
  FROM hotel_docs
),
authors AS (SELECT DISTINCT r.Author AS Author FROM flat WHERE r.Author IS NOT NULL),
dict AS (SELECT Author, row_number() OVER (ORDER BY Author) - 1 AS userId FROM authors),
cand AS (
  SELECT d.userId, trim(f.HotelID, ' ') AS h, trim(f.r.Ratings.Overall, ' ') AS o
  FROM flat f JOIN dict d ON d.Author = f.r.Author
)
SELECT userId, CAST(h AS BIGINT) AS hotelId, CAST(o AS DOUBLE) AS rating FROM cand
WHERE regexp_full_match(h, '-?[0-9]+') AND TRY_CAST(h AS BIGINT) IS NOT NULL
  AND regexp_full_match(o, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(o AS DOUBLE))
