WITH parsed AS (
  SELECT user_id, isbn, book_rating,
         CASE WHEN regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$')
                 AND TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 10
            THEN TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) END AS value
  FROM book_ratings),
checked AS (
  SELECT user_id, isbn, book_rating,
         CASE WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN isbn IS NULL THEN 'missing_isbn'
              WHEN value IS NULL THEN 'bad_rating' END AS problem,
         value
  FROM parsed),
clean AS (
  SELECT user_id, isbn, book_rating, value AS rating FROM checked WHERE problem IS NULL)
SELECT isbn, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_explicit,
       count(DISTINCT user_id) AS n_readers
FROM clean GROUP BY isbn
