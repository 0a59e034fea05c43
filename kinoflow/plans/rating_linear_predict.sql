WITH {clean_ratings},
train AS (SELECT * FROM clean WHERE ts % 10 <= 5),
um AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY 1),
mm AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY 1),
-- moments of the two means and the rating give the least-squares weights
m AS (
  SELECT avg(rating) AS y, avg(user_mean) AS a, avg(movie_mean) AS b, var_pop(user_mean) AS aa, var_pop(movie_mean) AS bb,
         covar_pop(user_mean, movie_mean) AS ab, covar_pop(user_mean, rating) AS ay, covar_pop(movie_mean, rating) AS cy
  FROM train JOIN um USING (user_id) JOIN mm USING (movie_id)),
w AS (SELECT *, (bb * ay - ab * cy) / (aa * bb - ab * ab) AS w1, (aa * cy - ab * ay) / (aa * bb - ab * ab) AS w2 FROM m)
SELECT user_id, movie_id, rating, user_mean, movie_mean, y + w1 * (user_mean - a) + w2 * (movie_mean - b) AS prediction
FROM clean JOIN um USING (user_id) JOIN mm USING (movie_id), w WHERE ts % 10 >= 8
