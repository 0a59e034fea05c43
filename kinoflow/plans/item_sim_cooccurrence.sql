WITH {clean_ratings}, {rating_pairs}
SELECT i AS item_i, j AS item_j, n, n / sqrt(ci.nr * cj.nr) AS sim
FROM rp JOIN cnt ci ON ci.movie_id = i JOIN cnt cj ON cj.movie_id = j
