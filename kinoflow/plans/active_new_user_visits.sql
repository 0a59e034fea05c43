WITH {site_actions}, {new_users},
per_user AS (
  SELECT a.user_id, count(*) AS visits
  FROM actions a JOIN new_users n ON a.user_id = n.user_id
  WHERE a.action_type = 0 AND a.ts >= n.regist_ts AND a.ts <= n.regist_ts + INTERVAL 7 DAY
  GROUP BY a.user_id),
named AS (SELECT p.user_id, u.username, p.visits FROM per_user p JOIN site_users u USING (user_id))
SELECT user_id, username, visits,
       CAST(row_number() OVER (ORDER BY visits DESC, user_id) AS INTEGER) AS rank
FROM named ORDER BY visits DESC, user_id LIMIT 10
