-- cosine of every ordered pair of distinct title embeddings (0 for a zero vector, clamped to [-1, 1])
normed AS (
  SELECT vid, CAST(vid_embedding AS DOUBLE[]) AS v,
         sqrt(list_sum(list_transform(CAST(vid_embedding AS DOUBLE[]), lambda x: x * x))) AS nrm
  FROM video_embeddings),
cos AS (
  SELECT a.vid, b.vid AS neighbour,
         CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
              ELSE greatest(-1.0, least(1.0, list_dot_product(a.v, b.v) / (a.nrm * b.nrm))) END AS sim
  FROM normed a JOIN normed b ON a.vid <> b.vid),
nbrs AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY vid ORDER BY sim DESC, neighbour) AS INTEGER) AS rank
    FROM cos)
  WHERE rank <= 20)
