SELECT day, CAST(k AS INTEGER) AS days_back,
       strftime(CAST(day AS DATE) - CAST(k AS INTEGER), '%Y-%m-%d') AS lookback_day
FROM (SELECT DISTINCT partition_day AS day FROM play_log), range(1, 8) AS r(k)
