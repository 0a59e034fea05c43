WITH {clean_ratings}, {adjusted_cosine}
SELECT i AS item_i, j AS item_j, a AS sim FROM adj WHERE i < j
