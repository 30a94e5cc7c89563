SELECT CAST(coalesce(author.num_cities, 0) AS INTEGER) AS num_cities,
       CAST(coalesce(author.num_helpful_votes, 0) AS INTEGER) AS num_helpful_votes,
       CAST(coalesce(author.num_reviews, 0) AS INTEGER) AS num_reviews,
       CAST(coalesce(author.num_type_reviews, 0) AS INTEGER) AS num_type_reviews,
       CAST(coalesce(id, 0) AS INTEGER) AS itemID,
       CAST(coalesce(num_helpful_votes, 0) AS INTEGER) AS helpful_votes,
       CAST(coalesce(offering_id, 0) AS INTEGER) AS offering_id
FROM hotel_reviews WHERE author IS NOT NULL AND author.num_cities IS NOT NULL
