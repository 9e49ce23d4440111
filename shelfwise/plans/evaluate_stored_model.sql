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
pred AS (
  SELECT t."user", t.item, t.label,
         CAST(list_dot_product(rf.features, bf.features) AS DOUBLE) AS prediction
  FROM labelled t
  LEFT JOIN reader_factors rf ON rf.user_id = t."user"
  LEFT JOIN book_factors bf ON bf.isbn = t.item
  WHERE t.split = 'test')
SELECT count(*) AS n_test,
       count(prediction) AS n_scored,
       sqrt(avg(power(prediction - label, 2))) AS rmse,
       CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND round(prediction) = label) AS DOUBLE)
         / nullif(count(prediction), 0) AS accuracy,
       1 - sqrt(avg(power(prediction - label, 2))) AS one_minus_rmse
FROM pred
