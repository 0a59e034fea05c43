WITH {clean_ratings},
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM clean GROUP BY movie_id),
dots AS (
  SELECT a.movie_id AS item_i, b.movie_id AS item_j, sum(a.rating * b.rating) AS dot
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2)
SELECT item_i, item_j, dot / (ni.norm * nj.norm) AS sim
FROM dots JOIN norms ni ON ni.movie_id = item_i JOIN norms nj ON nj.movie_id = item_j
