WITH {ratings_split}, {item_cf}
SELECT count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM recs r WHERE r.user_id = t.user_id AND r.movie_id = t.movie_id)) AS hits,
       count(*) AS test_rows,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM recs r WHERE r.user_id = t.user_id AND r.movie_id = t.movie_id)) / count(*) AS recall
FROM test t
