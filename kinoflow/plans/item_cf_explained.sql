WITH {clean_ratings}, {item_cf},
seeds AS (
  SELECT * FROM (
    SELECT user_id, movie_id, rating,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS sr
    FROM clean)
  WHERE sr <= 10),
support AS (
  SELECT s.user_id, n.item_j AS movie_id, s.movie_id AS seed, s.rating * n.sim AS w, n.sim
  FROM seeds s JOIN nbrs n ON n.item_i = s.movie_id),
agg AS (
  SELECT user_id, movie_id, list_sort(list(seed)) AS based_on, sum(w) AS weighted, sum(sim) AS sim_sum,
         sum(w) / sum(sim) AS score
  FROM support GROUP BY 1, 2)
SELECT user_id, movie_id, based_on, weighted, sim_sum, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, round(weighted, 9) DESC, movie_id) AS INTEGER) AS rank
FROM agg
