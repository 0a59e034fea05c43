-- quartile ratings: 1..5, linear inside the global quartile bands of x
cnt AS (SELECT count(*) AS n FROM scores),
sorted AS (SELECT x, row_number() OVER (ORDER BY x) AS pos FROM scores),
bounds AS (
  SELECT 0.0 AS b0,
    max(CASE WHEN pos = CAST(ceil(n * 0.25) AS BIGINT) THEN x END) AS b1,
    max(CASE WHEN pos = CAST(ceil(n * 0.5) AS BIGINT) THEN x END) AS b2,
    max(CASE WHEN pos = CAST(ceil(n * 0.75) AS BIGINT) THEN x END) AS b3,
    max(x) AS b4
  FROM sorted, cnt),
rated AS (
  SELECT s.did, s.video_id, s.x, s.day,
    CASE WHEN x <= b1 THEN CASE WHEN b1 = b0 THEN 1.0 ELSE 1 + (x - b0) / (b1 - b0) END
         WHEN x <= b2 THEN CASE WHEN b2 = b1 THEN 2.0 ELSE 2 + (x - b1) / (b2 - b1) END
         WHEN x <= b3 THEN CASE WHEN b3 = b2 THEN 3.0 ELSE 3 + (x - b2) / (b3 - b2) END
         WHEN x <= b4 THEN CASE WHEN b4 = b3 THEN 4.0 ELSE 4 + (x - b3) / (b4 - b3) END END AS rating
  FROM scores s, bounds)
