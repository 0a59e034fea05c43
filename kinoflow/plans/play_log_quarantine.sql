SELECT * FROM (
  SELECT *, CASE WHEN NOT coalesce(regexp_full_match(dur, '-?[0-9]+'), false) THEN 'dur'
                 WHEN coalesce(video_id, '') = '' THEN 'video_id'
                 WHEN coalesce(name, '') = '' THEN 'name'
                 WHEN source IS NULL THEN 'source' END AS reason
  FROM play_log)
WHERE reason IS NOT NULL
