SELECT r.user_id, r.isbn, r.book_rating, b.book_title, u.location
FROM book_ratings r
JOIN books b ON r.isbn = b.isbn
JOIN readers u ON r.user_id = u.user_id
