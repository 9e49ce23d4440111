WITH events AS (
  SELECT DISTINCT * FROM rating_events WHERE op = 'rate' AND user_id IS NOT NULL AND isbn IS NOT NULL),
rated AS (
  SELECT CAST(event_time AS DATE) AS day, user_id, isbn,
         TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) AS rating
  FROM events WHERE regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$')),
scored AS (
  SELECT day, list_dot_product(r.features::DOUBLE[], b.features::DOUBLE[]) - rating AS miss
  FROM rated LEFT JOIN reader_factors r USING (user_id) LEFT JOIN book_factors b USING (isbn)
  WHERE rating BETWEEN 0 AND 10)
SELECT day, count(*) AS n_ratings, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM scored GROUP BY day
