WITH interactions AS (
  SELECT r.user_id AS "user", r.isbn AS item, r.book_rating AS rating
  FROM book_ratings r
  JOIN books b ON r.isbn = b.isbn
  JOIN readers u ON r.user_id = u.user_id),
valid AS (
  SELECT * FROM interactions WHERE rating IS NOT NULL)
SELECT "user", item, rating FROM valid
