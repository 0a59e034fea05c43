-- watch scores: x = round(seconds watched / 5600, 10) per (did, video_id) over plays above 300 s
scores AS (
  SELECT did, video_id, round(sum(d) / 5600, 10) AS x, max(partition_day) AS day FROM (
    SELECT *,
      epoch(CASE WHEN regexp_full_match(stop_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(stop_time, '%Y-%m-%d %H:%M:%S') END)
      - epoch(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END) AS d
    FROM (SELECT did, video_id, start_time, stop_time, max(partition_day) AS partition_day
          FROM play_log WHERE video_id <> '' GROUP BY 1, 2, 3, 4))
  WHERE d > 300 GROUP BY did, video_id)
