WITH {watch_scores}, {quartile_ratings}
SELECT did, video_id, x, day, rating FROM rated
