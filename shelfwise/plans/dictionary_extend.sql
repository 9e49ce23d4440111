WITH interactions AS (
  SELECT r.user_id AS "user", r.isbn AS item, r.book_rating AS rating
  FROM book_ratings r
  JOIN books b ON r.isbn = b.isbn
  JOIN readers u ON r.user_id = u.user_id),
old AS (
  SELECT label, frequency,
         CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS code
  FROM (SELECT item AS label, count(*) AS frequency
        FROM interactions WHERE item IS NOT NULL GROUP BY 1)),
fresh AS (
  SELECT isbn AS label, count(*) AS frequency
  FROM (SELECT DISTINCT * FROM rating_events)
  WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND isbn NOT IN (SELECT label FROM old)
  GROUP BY 1)
SELECT label, code, false AS is_new FROM old
UNION ALL
SELECT label,
       CAST(coalesce((SELECT max(code) FROM old), -1) + row_number() OVER (ORDER BY frequency DESC, label) AS INTEGER) AS code,
       true AS is_new
FROM fresh
