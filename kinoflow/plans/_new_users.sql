-- users registered from 2024-01-01 to 2024-02-29 with a readable registration time
new_users AS (
  SELECT user_id, username, regist_ts FROM (
    SELECT *, CASE WHEN regexp_full_match(regist_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(regist_time, '%Y-%m-%d %H:%M:%S') END AS regist_ts
    FROM site_users)
  WHERE regist_ts >= TIMESTAMP '2024-01-01' AND regist_ts < TIMESTAMP '2024-03-01')
