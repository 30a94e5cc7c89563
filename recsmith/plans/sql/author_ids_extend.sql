WITH flat AS (
  SELECT HotelInfo.HotelID AS HotelID, HotelInfo."Name" AS hotel_name,
         unnest(range(len(Reviews))) AS pos, unnest(Reviews) AS r
  FROM hotel_docs
),
authors AS (SELECT DISTINCT r.Author AS Author FROM flat WHERE r.Author IS NOT NULL),
fresh AS (SELECT Author FROM authors WHERE Author NOT IN (SELECT Author FROM hotel_users WHERE Author IS NOT NULL)),
top AS (SELECT coalesce(max(userID), -1) AS m FROM hotel_users)
SELECT userID, Author, false AS is_new FROM hotel_users
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY Author) AS userID, Author, true AS is_new FROM fresh
