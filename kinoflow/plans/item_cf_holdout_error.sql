WITH {clean_ratings}, {item_cf_predictions}
SELECT count(*) AS n, avg((rating - prediction) ^ 2) AS mse, sqrt(avg((rating - prediction) ^ 2)) AS rmse,
       avg(abs(rating - prediction)) AS mae,
       count(*) FILTER (WHERE rating <= 1 AND prediction >= 4) AS false_positives
FROM predictions
