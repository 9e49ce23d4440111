WITH interactions AS (
  SELECT r.user_id AS "user", r.isbn AS item, r.book_rating AS rating
  FROM book_ratings r
  JOIN books b ON r.isbn = b.isbn
  JOIN readers u ON r.user_id = u.user_id),
topk AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, score FROM (
    SELECT l.user_id, r.isbn,
           CAST(list_dot_product(l.features, r.features) AS DOUBLE) AS score,
           row_number() OVER (PARTITION BY l.user_id
                              ORDER BY CAST(list_dot_product(l.features, r.features) AS DOUBLE) DESC, r.isbn) AS rank
    FROM reader_factors l, book_factors r)
  WHERE rank <= 20),
chosen AS (
  SELECT user_id FROM book_ratings
  WHERE user_id IN (SELECT user_id FROM reader_factors)
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT "user", item, rating FROM interactions
WHERE item IN (SELECT isbn FROM topk WHERE user_id = (SELECT user_id FROM chosen))
