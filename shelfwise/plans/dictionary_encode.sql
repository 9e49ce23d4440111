WITH interactions AS (
  SELECT r.user_id AS "user", r.isbn AS item, r.book_rating AS rating
  FROM book_ratings r
  JOIN books b ON r.isbn = b.isbn
  JOIN readers u ON r.user_id = u.user_id),
valid AS (
  SELECT * FROM interactions WHERE rating IS NOT NULL),
user_dictionary AS (
  SELECT label, frequency,
         CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS code
  FROM (SELECT "user" AS label, count(*) AS frequency
        FROM interactions WHERE "user" IS NOT NULL GROUP BY 1)),
book_dictionary AS (
  SELECT label, frequency,
         CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS code
  FROM (SELECT item AS label, count(*) AS frequency
        FROM interactions WHERE item IS NOT NULL GROUP BY 1)),
rating_dictionary AS (
  SELECT label, frequency,
         CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS code
  FROM (SELECT rating AS label, count(*) AS frequency
        FROM interactions WHERE rating IS NOT NULL GROUP BY 1)),
encoded AS (
  SELECT v."user", v.item, v.rating, ud.code AS user_code, bd.code AS item_code, rd.code AS rating_code
  FROM valid v
  JOIN user_dictionary ud ON ud.label = v."user"
  JOIN book_dictionary bd ON bd.label = v.item
  JOIN rating_dictionary rd ON rd.label = v.rating)
SELECT "user", item, rating, user_code, item_code, rating_code FROM encoded
