SELECT author."location" AS "location", count(*) AS n FROM hotel_reviews GROUP BY 1
