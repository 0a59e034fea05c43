-- valid lines of a rating set; empty pieces at the end of a line do not count
cut AS (SELECT file, line, string_split(line, '::') AS raw FROM rating_set_lines),
pieces AS (
  SELECT file, line,
         raw[1:coalesce(list_max(list_transform(range(1, len(raw) + 1), lambda i: CASE WHEN raw[i] <> '' THEN i END)), 0)] AS p
  FROM cut),
set_ratings AS (
  SELECT DISTINCT line, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id,
         CAST(p[3] AS DOUBLE) AS rating, CAST(p[4] AS BIGINT) AS ts
  FROM pieces
  WHERE file = 'ratings' AND len(p) = 4 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
    AND regexp_full_match(p[3], '-?[0-9]+([.][0-9]+)?') AND regexp_full_match(p[4], '-?[0-9]+')),
set_movies AS (
  SELECT CAST(p[1] AS BIGINT) AS movie_id, arg_max(p[2], line) AS title, arg_max(p[3], line) AS genres
  FROM pieces WHERE file = 'movies' AND len(p) = 3 AND regexp_full_match(p[1], '-?[0-9]+') GROUP BY 1),
set_users AS (
  SELECT CAST(p[1] AS BIGINT) AS user_id, arg_max(p[2], line) AS gender, CAST(arg_max(p[3], line) AS BIGINT) AS age,
         CAST(arg_max(p[4], line) AS BIGINT) AS occupation, arg_max(p[5], line) AS zip
  FROM pieces
  WHERE file = 'users' AND len(p) = 5 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
    AND regexp_full_match(p[4], '-?[0-9]+') GROUP BY 1),
rating_set AS (
  SELECT r.user_id, r.movie_id, rating, ts, title, genres, gender, age, occupation, zip
  FROM set_ratings r LEFT JOIN set_movies m ON m.movie_id = r.movie_id LEFT JOIN set_users u ON u.user_id = r.user_id)
