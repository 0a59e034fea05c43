WITH {clean_ratings}, {rating_pairs},
u AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS U FROM clean),
cells AS (
  SELECT i, j, CAST(n AS DOUBLE) AS k11, CAST(ci.nr - n AS DOUBLE) AS k12, CAST(cj.nr - n AS DOUBLE) AS k21,
         u.U - ci.nr - cj.nr + n AS k22, CAST(ci.nr AS DOUBLE) AS ni, CAST(cj.nr AS DOUBLE) AS nj, u.U
  FROM rp JOIN cnt ci ON ci.movie_id = i JOIN cnt cj ON cj.movie_id = j, u),
g AS (
  SELECT i, j, 2 * (
      CASE WHEN k11 > 0 THEN k11 * ln(k11 * U / (ni * nj)) ELSE 0 END
    + CASE WHEN k12 > 0 THEN k12 * ln(k12 * U / (ni * (U - nj))) ELSE 0 END
    + CASE WHEN k21 > 0 THEN k21 * ln(k21 * U / ((U - ni) * nj)) ELSE 0 END
    + CASE WHEN k22 > 0 THEN k22 * ln(k22 * U / ((U - ni) * (U - nj))) ELSE 0 END) AS g2
  FROM cells)
SELECT item_i, item_j, sim, rank FROM (
  SELECT i AS item_i, j AS item_j, 1 - 1 / (1 + g2) AS sim,
         CAST(row_number() OVER (PARTITION BY i ORDER BY 1 - 1 / (1 + g2) DESC, j) AS INTEGER) AS rank
  FROM g)
WHERE rank <= 5
