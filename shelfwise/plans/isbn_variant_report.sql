WITH raw AS (
  SELECT isbn, count(*) AS n_rows FROM book_ratings WHERE isbn IS NOT NULL GROUP BY isbn),
missing AS (
  SELECT isbn, n_rows, replace(regexp_replace(isbn, '[ -]', '', 'g'), 'x', 'X') AS normal_form
  FROM raw WHERE isbn NOT IN (SELECT isbn FROM books))
SELECT m.isbn, min(b.isbn) AS catalogue_isbn, m.n_rows
FROM missing m JOIN books b ON b.isbn = m.normal_form
GROUP BY m.isbn, m.n_rows
