WITH {engaged_plays},
tags AS (
  SELECT DISTINCT media_id, trim(t) AS single_tag
  FROM (SELECT media_id, unnest(string_split(tag, ',')) AS t FROM media_catalog)
  WHERE trim(t) <> '')
SELECT e.partition_day AS day, e.category, t.single_tag,
       CAST(ceil(sum(e.dur_sec) / 3600) AS BIGINT) AS sum_dur_hours, count(*) AS count_numbers
FROM engaged e JOIN tags t ON t.media_id = e.video_id
GROUP BY 1, 2, 3
