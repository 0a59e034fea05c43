WITH {valid_plays}, {history_rows}, {title_neighbours},
watched AS (SELECT DISTINCT did, vid FROM hist),
counts AS (SELECT video_id, count(*) AS plays FROM valid GROUP BY video_id),
pop AS (
  SELECT video_id, round(0.5 * plays / max(plays) OVER (), 2) AS score FROM (
    SELECT * FROM counts ORDER BY plays DESC, video_id LIMIT 50)),
cands AS (
  SELECT w.did, n.neighbour AS video_id, n.sim AS score FROM watched w JOIN nbrs n ON n.vid = w.vid
  UNION ALL
  SELECT d.did, p.video_id, p.score FROM (SELECT DISTINCT did FROM watched) d CROSS JOIN pop p),
best AS (SELECT did, video_id, max(score) AS score FROM cands GROUP BY did, video_id),
unseen AS (
  SELECT * FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM watched w WHERE w.did = b.did AND w.vid = b.video_id))
SELECT did, video_id, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY did ORDER BY score DESC, video_id) AS INTEGER) AS rank
  FROM unseen)
WHERE rank <= 50
