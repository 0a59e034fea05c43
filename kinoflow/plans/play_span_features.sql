WITH {valid_plays},
s AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS st
  FROM valid),
d AS (SELECT *, CAST(st AS DATE) AS sd, CAST(partition_day AS DATE) AS pd FROM s WHERE st IS NOT NULL)
SELECT did, video_id, start_time, partition_day,
  CAST(hour(st) AS INTEGER) AS hour, CAST(dayofweek(st) + 1 AS INTEGER) AS weekday,
  CAST(pd - sd AS INTEGER) AS days_late,
  (sd - CAST(dayofweek(sd) AS INTEGER)) = (pd - CAST(dayofweek(pd) AS INTEGER)) AS same_week,
  CAST(date_trunc('month', sd) AS DATE) AS month_first,
  last_day(sd) AS month_last,
  CAST(date_trunc('month', sd) + INTERVAL 1 MONTH AS DATE) AS next_month_first
FROM d
