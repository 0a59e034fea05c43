-- each user's 100 most Pearson-similar users (2 or more co-rated movies, sim > 0)
up AS (
  SELECT a.user_id AS u, b.user_id AS v, count(*) AS n, sum(a.rating) AS sx, sum(b.rating) AS sy,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy
  FROM clean a JOIN clean b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY 1, 2),
ur AS (
  SELECT u, v, n, sxy, sx, sy, sqrt(greatest(n * sxx - sx * sx, 0)) AS rx, sqrt(greatest(n * syy - sy * sy, 0)) AS ry
  FROM up WHERE n >= 2),
us AS (SELECT u, v, (n * sxy - sx * sy) / (rx * ry) AS sim FROM ur WHERE rx > 1e-9 AND ry > 1e-9),
unbrs AS (
  SELECT * FROM (
    SELECT u AS user_id, v AS neighbour_id, sim,
           CAST(row_number() OVER (PARTITION BY u ORDER BY round(sim, 9) DESC, v) AS INTEGER) AS rank
    FROM us WHERE round(sim, 9) > 0)
  WHERE rank <= 100)
