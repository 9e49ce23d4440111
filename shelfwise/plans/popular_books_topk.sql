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
  SELECT user_id, isbn, book_rating, value AS rating FROM checked WHERE problem IS NULL),
per_book AS (
  SELECT isbn, count(DISTINCT user_id) AS n_readers, avg(rating) AS mean_rating
  FROM clean
  WHERE rating BETWEEN 1 AND 10 AND isbn IN (SELECT isbn FROM books)
  GROUP BY isbn)
SELECT CAST(row_number() OVER (ORDER BY n_readers DESC, isbn) AS INTEGER) AS rank, isbn, n_readers, mean_rating
FROM per_book
ORDER BY n_readers DESC, isbn
LIMIT 20
