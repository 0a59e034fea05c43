WITH {engaged_plays},
g AS (
  SELECT partition_day AS day, category, video_id, name,
         CAST(ceil(sum(dur_sec) / 3600) AS BIGINT) AS sum_dur_hours, count(*) AS count_numbers
  FROM engaged GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, category
      ORDER BY sum_dur_hours DESC, count_numbers DESC, video_id ASC NULLS FIRST, name ASC NULLS FIRST)
      AS INTEGER) AS rank
  FROM g)
SELECT * FROM r WHERE rank <= 100
