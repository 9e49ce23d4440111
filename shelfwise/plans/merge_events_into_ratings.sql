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
events AS (
  SELECT DISTINCT * FROM rating_events),
checked_events AS (
  SELECT event_id, user_id, isbn, op,
         CASE WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN isbn IS NULL THEN 'missing_isbn'
              WHEN op = 'rate' AND (CASE WHEN regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$')
                 AND TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 10
            THEN TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) END) IS NULL THEN 'bad_rating' END AS problem,
         CASE WHEN op = 'rate' THEN CASE WHEN regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$')
                 AND TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) BETWEEN 0 AND 10
            THEN TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) END END AS parsed,
         event_time, received_at, source
  FROM events),
valid_events AS (
  SELECT * FROM checked_events WHERE problem IS NULL),
governing AS (
  SELECT * FROM valid_events
  QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY event_time DESC, event_id DESC) = 1),
snapshot AS (
  SELECT user_id, isbn, max(rating) AS rating FROM clean GROUP BY user_id, isbn)
SELECT user_id, isbn,
       CAST(CASE WHEN g.op = 'rate' THEN g.parsed ELSE s.rating END AS INTEGER) AS rating,
       coalesce(g.op = 'rate', false) AS from_feed
FROM snapshot s FULL JOIN governing g USING (user_id, isbn)
WHERE g.op IS NULL OR g.op = 'rate'
