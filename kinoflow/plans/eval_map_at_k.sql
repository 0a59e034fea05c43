WITH {ratings_split}, {item_cf},
marked AS (
  SELECT r.user_id, r.rank,
         CASE WHEN EXISTS (SELECT 1 FROM test t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id)
              THEN 1 ELSE 0 END AS hit
  FROM recs r WHERE r.rank <= 50),
cum AS (
  SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS hits_so_far
  FROM marked),
per_user AS (SELECT user_id, sum(CASE WHEN hit = 1 THEN hits_so_far / rank ELSE 0 END) AS s FROM cum GROUP BY 1),
sizes AS (SELECT user_id, count(*) AS nt FROM test GROUP BY 1),
ap AS (
  SELECT CASE WHEN coalesce(z.nt, 0) = 0 THEN 1.0 ELSE p.s / least(z.nt, 50) END AS ap
  FROM per_user p LEFT JOIN sizes z USING (user_id))
SELECT avg(ap) AS map, count(*) AS users FROM ap
