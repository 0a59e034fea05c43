WITH {rating_set},
heard AS (
  SELECT unnest(list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> ''))) AS genre, gender, user_id, age, rating
  FROM rating_set WHERE age > 20 AND title IS NOT NULL AND gender IS NOT NULL),
ages AS (SELECT genre, gender, count(*) AS raters, round(avg(age)) AS mean_age
         FROM (SELECT DISTINCT genre, gender, user_id, age FROM heard) GROUP BY 1, 2)
SELECT genre, gender, raters, count(*) AS ratings, mean_age, round(avg(rating), 2) AS mean_rating
FROM heard JOIN ages USING (genre, gender) GROUP BY genre, gender, raters, mean_age
