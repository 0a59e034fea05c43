WITH {valid_plays}, {history_rows}, {title_neighbours},
watched AS (SELECT DISTINCT did, vid FROM hist),
versions AS (SELECT unnest(['2024-03-13', '2024-03-14']) AS day),
counts AS (SELECT day, video_id, count(*) AS plays FROM versions JOIN valid ON partition_day <= day GROUP BY ALL),
pop AS (
  SELECT day, video_id, round(0.5 * plays / max(plays) OVER (PARTITION BY day), 2) AS score FROM (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY day ORDER BY plays DESC, video_id) <= 50)),
cands AS (
  SELECT day, w.did, n.neighbour AS video_id, n.sim AS score FROM versions, watched w JOIN nbrs n ON n.vid = w.vid
  UNION ALL
  SELECT day, did, video_id, score FROM (SELECT DISTINCT did FROM watched), pop),
best AS (SELECT day, did, video_id, max(score) AS score FROM cands GROUP BY ALL),
recs AS (
  SELECT day, did, video_id, round(score, 6) AS score,
         CAST(row_number() OVER (PARTITION BY day, did ORDER BY best.score DESC, video_id) AS INTEGER) AS rank
  FROM best ANTI JOIN watched w ON w.did = best.did AND w.vid = best.video_id
  QUALIFY rank <= 50)
SELECT did, video_id, CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.score, n.rank, o.score AS old_score, o.rank AS old_rank
FROM (SELECT * FROM recs WHERE day = '2024-03-14') n
FULL JOIN (SELECT * FROM recs WHERE day = '2024-03-13') o USING (did, video_id)
WHERE n.score IS DISTINCT FROM o.score OR n.rank IS DISTINCT FROM o.rank
