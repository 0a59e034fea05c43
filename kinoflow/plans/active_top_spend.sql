WITH {site_actions},
per_user AS (
  SELECT user_id, CAST(round(sum(CAST(purchase_money AS DECIMAL(38, 10))), 2) AS DOUBLE) AS spend
  FROM actions
  WHERE action_type = 1 AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-01'
  GROUP BY user_id),
named AS (SELECT p.user_id, u.username, p.spend FROM per_user p JOIN site_users u USING (user_id))
SELECT user_id, username, spend,
       CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, user_id) AS INTEGER) AS rank
FROM named ORDER BY spend DESC NULLS LAST, user_id LIMIT 10
