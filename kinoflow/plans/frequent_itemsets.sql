WITH {baskets}
SELECT items, freq, freq / (SELECT n FROM nb) AS support FROM freq
