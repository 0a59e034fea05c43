WITH {valid_plays},
c AS (
  SELECT category, video_source, count(*) FILTER (WHERE dur_sec > 300) AS clicks,
         count(*) FILTER (WHERE NOT dur_sec > 300) AS non_clicks
  FROM valid GROUP BY 1, 2),
u AS (
  SELECT *, (clicks + 1) / (clicks + non_clicks + 2)
            + sqrt(2 * ln(sum(clicks + non_clicks) OVER (PARTITION BY category)) / (clicks + non_clicks)) AS ucb
  FROM c)
SELECT category, video_source, clicks, non_clicks, ucb,
       CAST(row_number() OVER (PARTITION BY category ORDER BY ucb DESC, video_source ASC NULLS FIRST) AS INTEGER) AS rank
FROM u
