WITH {site_actions},
per_user AS (
  SELECT user_id, count(*) AS actions FROM actions
  WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-01' GROUP BY user_id),
named AS (SELECT p.user_id, u.username, p.actions FROM per_user p JOIN site_users u USING (user_id))
SELECT user_id, username, actions,
       CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INTEGER) AS rank
FROM named ORDER BY actions DESC, user_id LIMIT 25
