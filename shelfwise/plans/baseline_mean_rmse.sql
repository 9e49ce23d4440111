WITH interactions AS (
  SELECT r.user_id AS "user", r.isbn AS item, r.book_rating AS rating
  FROM book_ratings r
  JOIN books b ON r.isbn = b.isbn
  JOIN readers u ON r.user_id = u.user_id),
valid AS (
  SELECT * FROM interactions WHERE rating IS NOT NULL),
split AS (
  SELECT "user", item, rating,
         CASE WHEN CAST(concat('0x', substr(md5(concat_ws(':', '42', "user", item)), 1, 8)) AS BIGINT) % 10000 < 8000
              THEN 'train' ELSE 'test' END AS split
  FROM valid),
labelled AS (
  SELECT "user", item, rating, split, CAST(trim(rating) AS DOUBLE) AS label
  FROM split
  WHERE regexp_matches(trim(rating), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')),
train_mean AS (SELECT avg(label) AS m FROM labelled WHERE split = 'train')
SELECT (SELECT m FROM train_mean) AS train_mean,
       count(*) AS n_test,
       sqrt(avg(power(label - (SELECT m FROM train_mean), 2))) AS rmse
FROM labelled WHERE split = 'test'
