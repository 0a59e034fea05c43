WITH counts AS (
  SELECT CAST(partition_day AS DATE) AS day, count(*) AS n,
    count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(dur, '-?[0-9]+'), false)
                                AND coalesce(video_id <> '', false) AND coalesce(name <> '', false)
                                AND source IS NOT NULL)) AS bad
  FROM play_log GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts),
daily AS (
  SELECT s.day, coalesce(c.n, 0) AS n, coalesce(c.bad, 0) AS bad
  FROM spine s LEFT JOIN counts c ON c.day = s.day),
g AS (
  SELECT d.day, d.n, d.bad, coalesce(p.n, 0) AS n_prev
  FROM daily d LEFT JOIN daily p ON p.day = CAST(d.day - INTERVAL 1 DAY AS DATE)),
m AS (
  SELECT *, CASE WHEN n_prev <> 0 THEN (n - n_prev) / n_prev END AS change,
            CASE WHEN n <> 0 THEN bad / n END AS bad_ratio
  FROM g)
SELECT day, n, bad, n_prev, change, bad_ratio,
       NOT (n = 0 OR coalesce(change < -0.6, false) OR coalesce(bad_ratio > 0.3, false)) AS passed
FROM m
