WITH catalogue AS (SELECT DISTINCT isbn FROM books),
raw AS (
  SELECT user_id, isbn, 'rate' AS op, book_rating, NULL AS event_time, NULL AS event_id FROM book_ratings
  UNION ALL
  SELECT user_id, isbn, op, book_rating, event_time, event_id FROM rating_events),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$')
                 THEN TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) END AS rating,
         CASE WHEN isbn IN (SELECT isbn FROM catalogue) THEN isbn
              ELSE replace(replace(replace(isbn, ' ', ''), '-', ''), 'x', 'X') END AS book
  FROM raw WHERE user_id IN (SELECT user_id FROM readers)),
newest AS (
  SELECT * FROM parsed
  WHERE book IN (SELECT isbn FROM catalogue) AND (op <> 'rate' OR rating BETWEEN 0 AND 10)
  QUALIFY row_number() OVER (PARTITION BY user_id, book ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1)
SELECT user_id, book AS isbn, rating FROM newest WHERE op = 'rate'
