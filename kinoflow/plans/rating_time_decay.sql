WITH {watch_scores}, {quartile_ratings},
latest AS (SELECT max(day) AS latest FROM rated),
d AS (
  SELECT did, video_id, rating,
         greatest(1.0, rating * pow(0.98, CAST(latest AS DATE) - CAST(day AS DATE))) AS decayed
  FROM rated, latest)
SELECT did, video_id, rating, decayed,
       CAST(row_number() OVER (PARTITION BY did ORDER BY decayed DESC, video_id) AS INTEGER) AS rank
FROM d
