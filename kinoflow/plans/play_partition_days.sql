SELECT partition_day AS day, count(*) AS rows,
       partition_day = max(partition_day) OVER () AS is_latest
FROM play_log GROUP BY partition_day
