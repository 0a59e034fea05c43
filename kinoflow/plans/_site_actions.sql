-- site actions: readable times only (three layouts), one row per log_id
actions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY user_id) AS rn FROM (
      SELECT *,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
               THEN try_strptime(action_time, '%Y-%m-%dT%H:%M:%S')
             WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2}')
               THEN try_strptime(action_time, '%Y-%m-%d') END AS ts
      FROM user_actions)
    WHERE ts IS NOT NULL)
  WHERE rn = 1)
