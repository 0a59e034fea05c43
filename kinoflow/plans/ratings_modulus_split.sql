WITH {clean_ratings}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END AS split
FROM clean
