WITH {clean_ratings}, {item_cf}
SELECT user_id, movie_id, score, rank FROM recs
