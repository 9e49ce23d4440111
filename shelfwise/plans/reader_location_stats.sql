WITH placed AS (
  SELECT user_id, lower(trim(string_split(location, ',')[-1])) AS place, len(string_split(location, ',')) AS n_parts FROM readers),
countries AS (
  SELECT user_id, CASE WHEN n_parts >= 3 AND place NOT IN ('', 'n/a') THEN place ELSE 'unknown' END AS country FROM placed),
rated AS (
  SELECT user_id, TRY_CAST(regexp_extract(trim(book_rating), '^([0-9]+)', 1) AS INTEGER) AS rating
  FROM book_ratings WHERE isbn IS NOT NULL AND regexp_matches(trim(book_rating), '^[0-9]+(\.0*)?$'))
SELECT country, count(DISTINCT c.user_id) AS n_readers, count(DISTINCT r.user_id) AS n_raters,
       avg(r.rating) FILTER (r.rating > 0) AS mean_explicit
FROM countries c LEFT JOIN (SELECT * FROM rated WHERE rating BETWEEN 0 AND 10) r USING (user_id)
GROUP BY country
