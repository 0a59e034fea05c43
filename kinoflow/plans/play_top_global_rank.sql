WITH {valid_plays},
counts AS (SELECT category, video_id, count(*) AS plays FROM valid GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS global_rank,
         CAST(row_number() OVER (PARTITION BY category ORDER BY plays DESC, video_id) AS INTEGER) AS group_rank
  FROM counts)
SELECT category, video_id, plays, group_rank, global_rank FROM ranked WHERE group_rank <= 3
