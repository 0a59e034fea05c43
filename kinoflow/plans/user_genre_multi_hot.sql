WITH {clean_ratings},
mg AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies),
gs AS (SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS g FROM (SELECT DISTINCT genre FROM mg)),
ng AS (SELECT count(*) AS n FROM gs),
users AS (SELECT DISTINCT user_id FROM clean),
hits AS (
  SELECT c.user_id, gs.g, count(*) AS cnt FROM clean c JOIN mg ON mg.movie_id = c.movie_id
  JOIN gs ON gs.genre = mg.genre GROUP BY 1, 2),
grid AS (SELECT u.user_id, gs.g FROM users u, gs)
SELECT grid.user_id, list(CAST(coalesce(h.cnt, 0) AS DOUBLE) ORDER BY grid.g) AS vector
FROM grid LEFT JOIN hits h ON h.user_id = grid.user_id AND h.g = grid.g
GROUP BY grid.user_id
