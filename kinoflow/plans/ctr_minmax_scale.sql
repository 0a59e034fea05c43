WITH {parsed_samples},
e AS (SELECT sample_id, unnest(range(40)) AS k, unnest(v) AS x FROM parsed),
b AS (SELECT k, min(x) AS lo, max(x) AS hi FROM e GROUP BY k)
SELECT sample_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY k) AS scaled
FROM e JOIN b USING (k) GROUP BY sample_id
