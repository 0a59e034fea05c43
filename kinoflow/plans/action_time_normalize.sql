WITH parsed AS (
  SELECT log_id, action_time,
    CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
           THEN try_strptime(action_time, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(action_time, '%Y-%m-%d') END AS action_ts
  FROM user_actions)
SELECT log_id, action_time, action_ts,
       strftime(action_ts, '%Y%m%d') AS day, strftime(action_ts, '%Y%m') AS month,
       strftime(CAST(action_ts AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS prev_day,
       CAST(date_trunc('month', action_ts) AS DATE) AS month_start
FROM parsed
