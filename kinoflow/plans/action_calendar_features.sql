WITH timed AS (
  SELECT DISTINCT ON (log_id) log_id, user_id, action_type,
    coalesce(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), try_strptime(action_time, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(action_time, '%Y-%m-%d')) AS action_ts
  FROM user_actions)
SELECT *, year(action_ts) AS year, month(action_ts) AS month, hour(action_ts) AS hour,
       (hour(action_ts) + 23) % 24 AS prev_hour,
       CAST(date_trunc('month', action_ts) AS DATE) AS month_first, last_day(action_ts) AS month_last
FROM timed
