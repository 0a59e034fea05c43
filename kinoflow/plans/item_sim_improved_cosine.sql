WITH {clean_ratings}, {rating_pairs}, {adjusted_cosine}
SELECT adj.i AS item_i, adj.j AS item_j, a * adj.n / (ci.nr * log10(10 + cj.nr)) AS sim
FROM adj JOIN cnt ci ON ci.movie_id = adj.i JOIN cnt cj ON cj.movie_id = adj.j
