WITH years AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(year_of_publication), '^[0-9]{1,4}$')
                   AND CAST(trim(year_of_publication) AS INTEGER) BETWEEN 1000 AND 2026
              THEN CAST(trim(year_of_publication) AS INTEGER) END AS year
  FROM books)
SELECT isbn, book_title, book_author, year_of_publication, publisher, image_url_s, image_url_m, image_url_l,
       year,
       book_title IS NULL OR trim(book_title) = '' AS missing_title,
       count(*) OVER (PARTITION BY isbn) > 1 AS repeated_isbn,
       year_of_publication IS NOT NULL AND year IS NULL AS bad_year
FROM years
