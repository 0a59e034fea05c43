-- engaged plays: named plays over 300 s, one per (did, video_id, start_time, stop_time),
-- keeping the longest, then the latest load day, name and category
engaged AS (
  SELECT did, video_id, start_time, stop_time, dur_sec, partition_day, name, category FROM (
    SELECT *, CAST(dur AS BIGINT) AS dur_sec,
      row_number() OVER (PARTITION BY did, video_id, start_time, stop_time
                         ORDER BY CAST(dur AS BIGINT) DESC, partition_day DESC NULLS LAST,
                                  name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM play_log
    WHERE name <> '' AND regexp_full_match(dur, '-?[0-9]+') AND CAST(dur AS BIGINT) > 300)
  WHERE rn = 1)
