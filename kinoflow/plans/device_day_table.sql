WITH {valid_plays}
SELECT did, partition_day AS day, count(*) AS plays, count(DISTINCT video_id) AS titles, CAST(sum(dur_sec) AS BIGINT) AS seconds
FROM valid GROUP BY 1, 2
