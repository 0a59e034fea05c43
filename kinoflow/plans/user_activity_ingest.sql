WITH {site_actions}
SELECT a.log_id, a.user_id, a.ts AS action_ts, a.action_type,
       CASE WHEN a.action_type = 1 THEN a.purchase_money ELSE 0.0 END AS money,
       EXISTS (SELECT 1 FROM site_users u WHERE u.user_id = a.user_id) AS known
FROM actions a WHERE a.action_type IN (0, 1)
