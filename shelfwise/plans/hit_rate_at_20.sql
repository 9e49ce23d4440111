WITH interactions AS (
  SELECT r.user_id AS "user", r.isbn AS item, r.book_rating AS rating
  FROM book_ratings r
  JOIN books b ON r.isbn = b.isbn
  JOIN readers u ON r.user_id = u.user_id),
valid AS (
  SELECT * FROM interactions WHERE rating IS NOT NULL),
split AS (
  SELECT "user", item, rating,
         CASE WHEN CAST(concat('0x', substr(md5(concat_ws(':', '42', "user", item)), 1, 8)) AS BIGINT) % 10000 < 8000
              THEN 'train' ELSE 'test' END AS split
  FROM valid),
topk AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, score FROM (
    SELECT l.user_id, r.isbn,
           CAST(list_dot_product(l.features, r.features) AS DOUBLE) AS score,
           row_number() OVER (PARTITION BY l.user_id
                              ORDER BY CAST(list_dot_product(l.features, r.features) AS DOUBLE) DESC, r.isbn) AS rank
    FROM reader_factors l, book_factors r)
  WHERE rank <= 20),
test_books AS (
  SELECT DISTINCT "user" AS user_id, item AS isbn FROM split
  WHERE split = 'test' AND "user" IN (SELECT user_id FROM reader_factors))
SELECT t.user_id, count(*) AS n_test_books, count(k.isbn) AS hits
FROM test_books t
LEFT JOIN topk k ON k.user_id = t.user_id AND k.isbn = t.isbn
GROUP BY t.user_id
