-- offers of eligible film titles by the two accepted providers
titles AS (
  SELECT media_id FROM media_catalog
  WHERE category_name = '电影' AND is_positive = 0 AND status = 1
    AND source IN ('lumen', 'kestrel', 'lumen,kestrel', 'kestrel,lumen') AND title IS NOT NULL
    AND NOT (contains(title, '3D') OR contains(title, 'HDR') OR contains(title, 'Dolby Vision')
             OR contains(title, 'DRM') OR contains(title, '4K'))),
offers AS (
  SELECT DISTINCT media_id, third_source, is_tvod, is_vip FROM media_source
  WHERE status = 1 AND is_3d = 0 AND third_source IN ('lumen', 'kestrel')
    AND media_id IN (SELECT media_id FROM titles)),
daily AS (
  SELECT did, video_id AS vid, vip_state, max(mac) AS mac, max(uid) AS uid, max(name) AS name,
         max(source) AS source, CAST(sum(dur_sec) AS BIGINT) AS dur_time, count(*) AS click_nums,
         CAST(1 AS BIGINT) AS click_daily_nums, partition_day AS frist_play_date,
         partition_day AS last_play_date, partition_day AS day
  FROM (SELECT v.*, CASE WHEN o.is_vip = 0 AND o.is_tvod = 0 THEN 'NVip' ELSE 'SV' END AS vip_state
        FROM valid v JOIN offers o ON o.media_id = v.video_id AND o.third_source = v.source)
  GROUP BY did, video_id, vip_state, partition_day)
