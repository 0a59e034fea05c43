WITH {valid_plays}
SELECT did, mac, uid, video_id, name, category, source, video_source, province, city,
  CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS start_time,
  CASE WHEN regexp_full_match(stop_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(stop_time, '%Y-%m-%d %H:%M:%S') END AS stop_time,
  dur_sec AS dur, CAST(partition_day AS DATE) AS day
FROM valid
