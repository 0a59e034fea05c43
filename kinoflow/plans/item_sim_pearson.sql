WITH {clean_ratings}, {rating_pairs},
r AS (
  SELECT i, j, n, sxy, sx, sy, sqrt(greatest(n * sxx - sx * sx, 0)) AS rx, sqrt(greatest(n * syy - sy * sy, 0)) AS ry
  FROM rp)
SELECT i AS item_i, j AS item_j, n,
       (n / (n + 10.0)) * ((n * sxy - sx * sy) / (rx * ry)) AS sim
FROM r WHERE rx > 1e-9 AND ry > 1e-9
