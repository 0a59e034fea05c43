-- per ordered pair of distinct co-rated movies: common raters and rating sums; raters per movie
cnt AS (SELECT movie_id, count(*) AS nr, sum(rating * rating) AS ss FROM clean GROUP BY movie_id),
rp AS (
  SELECT a.movie_id AS i, b.movie_id AS j, count(*) AS n, sum(a.rating) AS sx, sum(b.rating) AS sy,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2)
