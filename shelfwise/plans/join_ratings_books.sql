SELECT r.user_id, r.isbn, r.book_rating, b.book_title
FROM book_ratings r
JOIN books b ON r.isbn = b.isbn
