WITH {site_actions}, {new_users},
per_user AS (
  SELECT a.user_id, CAST(round(sum(CAST(a.purchase_money AS DECIMAL(38, 10))), 2) AS DOUBLE) AS spend
  FROM actions a JOIN new_users n ON a.user_id = n.user_id
  WHERE a.action_type = 1 AND a.ts >= n.regist_ts AND a.ts <= n.regist_ts + INTERVAL 7 DAY
  GROUP BY a.user_id),
named AS (SELECT p.user_id, u.username, p.spend FROM per_user p JOIN site_users u USING (user_id))
SELECT user_id, username, spend,
       CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, user_id) AS INTEGER) AS rank
FROM named ORDER BY spend DESC NULLS LAST, user_id LIMIT 10
