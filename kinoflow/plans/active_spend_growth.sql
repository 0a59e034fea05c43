WITH {site_actions},
flagged AS (
  SELECT user_id, CAST(purchase_money AS DECIMAL(38, 10)) AS money,
         ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01' AS now,
         ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-01' AS before
  FROM actions WHERE action_type = 1),
per_user AS (
  SELECT user_id,
         CAST(round(coalesce(sum(CASE WHEN now THEN money END), 0)
                    - coalesce(sum(CASE WHEN before THEN money END), 0), 2) AS DOUBLE) AS growth
  FROM flagged WHERE now OR before GROUP BY user_id),
named AS (SELECT p.user_id, u.username, p.growth FROM per_user p JOIN site_users u USING (user_id))
SELECT user_id, username, growth,
       CAST(row_number() OVER (ORDER BY growth DESC, user_id) AS INTEGER) AS rank
FROM named ORDER BY growth DESC, user_id LIMIT 10
