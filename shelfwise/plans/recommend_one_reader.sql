WITH served AS (
  SELECT * FROM reader_factors WHERE user_id IN (SELECT user_id FROM readers)),
candidates AS (
  SELECT * FROM book_factors WHERE isbn IN (SELECT isbn FROM books)),
titles AS (
  SELECT isbn, min(book_title) AS title FROM books GROUP BY isbn),
ranked AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, isbn, score FROM (
    SELECT l.user_id, r.isbn,
           CAST(list_dot_product(l.features, r.features) AS DOUBLE) AS score,
           row_number() OVER (PARTITION BY l.user_id
                              ORDER BY CAST(list_dot_product(l.features, r.features) AS DOUBLE) DESC, r.isbn) AS rank
    FROM served l, candidates r)
  WHERE rank <= 20),
chosen AS (
  SELECT min(user_id) AS user_id FROM served)
SELECT k.user_id, k.rank, k.isbn, t.title, k.score
FROM ranked k LEFT JOIN titles t ON t.isbn = k.isbn
WHERE k.user_id = (SELECT user_id FROM chosen)
