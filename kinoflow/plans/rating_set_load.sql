WITH {rating_set}
SELECT * FROM rating_set
