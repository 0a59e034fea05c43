WITH e AS (
  SELECT vid, unnest(range(len(vid_embedding))) AS k, unnest(CAST(vid_embedding AS DOUBLE[])) AS v
  FROM video_embeddings)
SELECT CAST(a.k AS INTEGER) AS i, CAST(b.k AS INTEGER) AS j, sum(a.v * b.v) AS v
FROM e a JOIN e b ON a.vid = b.vid GROUP BY 1, 2
