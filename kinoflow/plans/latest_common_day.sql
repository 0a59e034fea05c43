WITH play_days AS (SELECT DISTINCT partition_day AS day FROM play_log),
ad_days AS (
  SELECT DISTINCT substr(f[12], 1, 10) AS day
  FROM (SELECT string_split(line, ',') AS f FROM ad_log_lines) WHERE len(f) >= 85)
SELECT max(day) AS day FROM (SELECT day FROM play_days INTERSECT SELECT day FROM ad_days)
