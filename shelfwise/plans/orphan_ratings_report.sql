SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
       count(*) FILTER (WHERE isbn IS NULL) AS n_null_isbn,
       count(*) FILTER (WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books)) AS n_unknown_isbn,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM readers)) AS n_unknown_user,
       count(*) FILTER (WHERE isbn IN (SELECT isbn FROM books) AND user_id IN (SELECT user_id FROM readers)) AS n_matched
FROM book_ratings
