WITH {clean_ratings},
g AS (
  SELECT movie_id, max(rating) AS max_rating, min(rating) AS min_rating, count(DISTINCT user_id) AS raters
  FROM clean GROUP BY movie_id)
SELECT g.movie_id, m.title, max_rating, min_rating, raters,
       CAST(row_number() OVER (ORDER BY raters DESC, g.movie_id) AS INTEGER) AS position
FROM g LEFT JOIN movies m ON m.movie_id = g.movie_id
