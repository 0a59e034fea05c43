SELECT *,
  CASE WHEN regexp_full_match(dur, '-?[0-9]+') THEN CAST(dur AS BIGINT) END AS dur_sec,
  CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS start_ts
FROM play_log
