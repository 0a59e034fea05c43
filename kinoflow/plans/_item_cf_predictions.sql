-- hold-out predictions: cosine on train, the test user's 50 most similar train-rated items (ties kept)
train AS (SELECT * FROM clean WHERE ts % 10 <= 5),
test AS (SELECT * FROM clean WHERE ts % 10 >= 8),
tnorms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM train GROUP BY movie_id),
tsims AS (
  SELECT d.i, d.j, d.dot / (ni.norm * nj.norm) AS sim FROM (
    SELECT a.movie_id AS i, b.movie_id AS j, sum(a.rating * b.rating) AS dot
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2) d
  JOIN tnorms ni ON ni.movie_id = d.i JOIN tnorms nj ON nj.movie_id = d.j),
cand AS (
  SELECT t.user_id, t.movie_id, r.rating AS r, s.sim,
         rank() OVER (PARTITION BY t.user_id, t.movie_id ORDER BY s.sim DESC) AS rk
  FROM test t JOIN train r ON r.user_id = t.user_id JOIN tsims s ON s.i = r.movie_id AND s.j = t.movie_id),
pred AS (
  SELECT user_id, movie_id, sum(r * sim) / sum(abs(sim)) AS p FROM cand WHERE rk <= 50 GROUP BY 1, 2),
predictions AS (
  SELECT t.user_id, t.movie_id, t.rating, coalesce(p.p, 0.0) AS prediction
  FROM test t LEFT JOIN pred p USING (user_id, movie_id))
