WITH {clean_ratings}, {item_cf_predictions}
SELECT user_id, movie_id, rating, prediction FROM predictions
