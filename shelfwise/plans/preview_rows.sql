SELECT user_id, isbn, book_rating FROM book_ratings
ORDER BY user_id ASC NULLS FIRST, isbn ASC NULLS FIRST, book_rating ASC NULLS FIRST
LIMIT 5
