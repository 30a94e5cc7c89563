WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM hotel_reviews) WHERE rn = 1),
loaded AS (
  SELECT id, offering_id, num_helpful_votes, author.username AS username, author."location" AS "location",
         author.num_cities AS num_cities, author.num_helpful_votes AS author_votes, author.num_reviews AS num_reviews,
         author.num_type_reviews AS num_type_reviews, ratings.overall AS overall,
         CASE WHEN regexp_full_match("date", '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$') THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract("date", '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 3), list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], regexp_extract("date", '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 1)), CAST(regexp_extract("date", '^(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), ([0-9]{4})$', 2) AS INTEGER)) AS DATE) END AS review_date, CASE WHEN regexp_full_match(date_stayed, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$') THEN TRY_CAST(printf('%s-%02d-01', regexp_extract(date_stayed, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 2), list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], regexp_extract(date_stayed, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 1))) AS DATE) END AS stay_month, via_mobile
  FROM once
)
SELECT offering_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews, avg(overall) AS mean_overall
FROM loaded WHERE review_date IS NOT NULL GROUP BY ALL
