WITH {valid_plays}, {history_rows}, {device_vectors},
pos AS (SELECT DISTINCT did, video_id, 1 AS label FROM valid WHERE dur_sec > 60),
neg AS (
  SELECT DISTINCT did, vid AS video_id, 0 AS label FROM hist h
  WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.did = h.did AND p.video_id = h.vid)),
pairs AS (SELECT * FROM pos UNION ALL SELECT * FROM neg)
SELECT p.did, p.video_id, CAST(p.label AS INTEGER) AS label,
       list_concat(d.vector, CAST(e.vid_embedding AS DOUBLE[])) AS features
FROM pairs p JOIN dvec d ON d.did = p.did JOIN video_embeddings e ON e.vid = p.video_id
