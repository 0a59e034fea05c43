-- mean embedding of the distinct titles in each device's history that have one
dtitles AS (SELECT DISTINCT did, vid FROM hist),
dvec_rows AS (SELECT t.did, e.vid_embedding FROM dtitles t JOIN video_embeddings e ON e.vid = t.vid),
dvec_pos AS (
  SELECT did, unnest(range(len(vid_embedding))) AS k, unnest(CAST(vid_embedding AS DOUBLE[])) AS v
  FROM dvec_rows),
dvec AS (
  SELECT p.did, CAST(c.n AS INTEGER) AS titles, list(p.m ORDER BY p.k) AS vector
  FROM (SELECT did, k, avg(v) AS m FROM dvec_pos GROUP BY did, k) p
  JOIN (SELECT did, count(*) AS n FROM dvec_rows GROUP BY did) c USING (did)
  GROUP BY p.did, c.n)
