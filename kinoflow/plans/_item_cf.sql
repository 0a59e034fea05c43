-- item-CF recommendations: cosine neighbours (40, sim > 0.05), terms over 0.03, unseen, top 50
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM clean GROUP BY movie_id),
dots AS (
  SELECT a.movie_id AS item_i, b.movie_id AS item_j, sum(a.rating * b.rating) AS dot
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2),
sims AS (
  SELECT item_i, item_j, dot / (ni.norm * nj.norm) AS sim
  FROM dots JOIN norms ni ON ni.movie_id = item_i JOIN norms nj ON nj.movie_id = item_j),
nbrs AS (
  SELECT * FROM (
    SELECT item_i, item_j, sim, row_number() OVER (PARTITION BY item_i ORDER BY sim DESC, item_j) AS rn
    FROM sims WHERE sim > 0.05)
  WHERE rn <= 40),
terms AS (
  SELECT c.user_id, n.item_j AS movie_id, n.sim * c.rating AS t
  FROM clean c JOIN nbrs n ON n.item_i = c.movie_id
  WHERE n.sim * c.rating > 0.03),
scores AS (SELECT user_id, movie_id, sum(t) AS score FROM terms GROUP BY 1, 2),
unseen AS (
  SELECT s.* FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = s.user_id AND c.movie_id = s.movie_id)),
recs AS (
  SELECT user_id, movie_id, score, CAST(rank AS INTEGER) AS rank
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM unseen)
  WHERE rank <= 50)
