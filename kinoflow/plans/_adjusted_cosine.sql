-- adjusted cosine of ordered pairs: ratings minus the user's mean, sums over common raters
cen AS (
  SELECT c.user_id, c.movie_id, c.rating - m.mean AS x
  FROM clean c JOIN (SELECT user_id, avg(rating) AS mean FROM clean GROUP BY user_id) m USING (user_id)),
adj AS (
  SELECT i, j, n, sxy / (sqrt(sxx) * sqrt(syy)) AS a FROM (
    SELECT a.movie_id AS i, b.movie_id AS j, count(*) AS n, sum(a.x * b.x) AS sxy,
           sum(a.x * a.x) AS sxx, sum(b.x * b.x) AS syy
    FROM cen a JOIN cen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2)
  WHERE sqrt(sxx) > 1e-9 AND sqrt(syy) > 1e-9)
