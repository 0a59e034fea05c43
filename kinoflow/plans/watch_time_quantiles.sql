WITH {valid_plays},
cnt AS (SELECT count(*) AS n FROM valid),
s AS (SELECT dur_sec AS v, row_number() OVER (ORDER BY dur_sec) AS pos FROM valid),
p AS (SELECT CAST(p AS DOUBLE) AS p FROM (VALUES (0.25), (0.5), (0.75), (1.0)) AS t(p))
SELECT p.p, s.v AS value FROM p, cnt, s WHERE s.pos = CAST(ceil(cnt.n * p.p) AS BIGINT)
