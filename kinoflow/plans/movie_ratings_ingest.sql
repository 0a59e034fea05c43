WITH {clean_ratings}
SELECT c.user_id, c.movie_id, c.rating, c.ts, m.title FROM clean c LEFT JOIN movies m ON m.movie_id = c.movie_id
