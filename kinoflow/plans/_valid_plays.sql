-- valid plays: distinct raw rows with a whole-number duration, a title id and name, and a provider
valid AS (
  SELECT *, CAST(dur AS BIGINT) AS dur_sec FROM (
    SELECT DISTINCT * FROM play_log
    WHERE regexp_full_match(dur, '-?[0-9]+') AND video_id <> '' AND name <> '' AND source IS NOT NULL))
