WITH {valid_plays},
totals AS (SELECT did, video_id, sum(dur_sec) AS total FROM valid GROUP BY 1, 2),
dev AS (SELECT did, count(*) AS titles, min(total) AS lo, max(total) AS hi FROM totals GROUP BY did)
SELECT t.did, t.video_id, CAST(t.total AS BIGINT) AS total,
       CASE WHEN hi = lo THEN 1.0 ELSE 1 + 4 * (total - lo) / (hi - lo) END AS rating
FROM totals t JOIN dev d ON d.did = t.did WHERE d.titles >= 20
