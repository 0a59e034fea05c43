WITH {clean_ratings}
SELECT user_id, list(movie_id ORDER BY rating DESC, movie_id) AS items,
       string_agg(printf('%d:%.1f', movie_id, rating), ',' ORDER BY rating DESC, movie_id) AS text
FROM clean GROUP BY user_id
