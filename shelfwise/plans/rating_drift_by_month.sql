WITH events AS (
  SELECT DISTINCT * FROM rating_events WHERE op = 'rate' AND user_id IS NOT NULL AND isbn IS NOT NULL),
rated AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
         TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) AS rating
  FROM events WHERE regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$'))
SELECT month, count(*) AS n_ratings,
       avg(rating) FILTER (rating > 0) AS mean_explicit,
       count(*) FILTER (rating = 0) / count(*) AS implicit_share
FROM rated WHERE rating BETWEEN 0 AND 10 GROUP BY month
