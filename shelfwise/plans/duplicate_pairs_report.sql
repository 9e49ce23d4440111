SELECT user_id, isbn, count(*) AS n_rows, count(DISTINCT book_rating) AS n_ratings
FROM book_ratings
WHERE user_id IS NOT NULL AND isbn IS NOT NULL
GROUP BY user_id, isbn
HAVING count(*) > 1
