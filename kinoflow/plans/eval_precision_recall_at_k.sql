WITH {ratings_split}, {item_cf},
st AS (SELECT user_id, avg(rating) AS m, stddev_pop(rating) AS sd FROM test GROUP BY 1),
relevant AS (
  SELECT t.user_id, t.movie_id FROM test t JOIN st USING (user_id) WHERE t.rating >= round(st.m + st.sd, 9)),
nrel AS (SELECT user_id, count(*) AS nr FROM relevant GROUP BY 1),
top AS (SELECT user_id, movie_id FROM recs WHERE rank <= 5),
ntop AS (SELECT user_id, count(*) AS nt FROM top GROUP BY 1),
hits AS (
  SELECT t.user_id, count(*) AS h FROM top t JOIN relevant r USING (user_id, movie_id) GROUP BY 1),
pu AS (
  SELECT coalesce(h.h, 0) / ntop.nt AS p, coalesce(h.h, 0) / nrel.nr AS r
  FROM nrel JOIN ntop USING (user_id) LEFT JOIN hits h USING (user_id)),
agg AS (SELECT avg(p) AS precision, avg(r) AS recall, count(*) AS users FROM pu)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       users
FROM agg
