-- clean ratings: valid rows, one per (user_id, movie_id), the latest and then the highest rating
clean AS (
  SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM movie_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
      AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL)
  WHERE rn = 1)
