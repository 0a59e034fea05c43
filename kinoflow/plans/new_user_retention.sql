WITH {site_actions},
registered AS (
  SELECT user_id, try_strptime(regist_time, '%Y-%m-%d %H:%M:%S') AS r FROM site_users),
new AS (
  SELECT user_id, r, CAST(r AS DATE) - CAST(dayofweek(r) AS INTEGER) AS cohort FROM registered
  WHERE r >= (SELECT date_trunc('day', min(ts)) FROM actions)),
active AS (
  SELECT cohort, CAST(floor(epoch(ts - r) / 604800) AS INTEGER) AS week, count(DISTINCT user_id) AS active
  FROM actions JOIN new USING (user_id) WHERE ts >= r GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM new GROUP BY cohort)
SELECT cohort, week, cohort_size, active, active / cohort_size AS retention FROM active JOIN sizes USING (cohort)
