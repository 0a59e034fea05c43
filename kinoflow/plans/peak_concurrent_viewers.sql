WITH {valid_plays},
runs AS (
  SELECT source, did, s, s + to_seconds(dur_sec) AS e
  FROM (SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS s FROM valid)
  WHERE dur_sec BETWEEN 1 AND 86400 AND s IS NOT NULL),
-- the number can only rise when a play starts or at midnight
moments AS (
  SELECT source, s AS moment FROM runs
  UNION SELECT source, date_trunc('day', e - INTERVAL 1 SECOND) FROM runs WHERE date_trunc('day', e - INTERVAL 1 SECOND) > s),
counts AS (
  SELECT m.source, m.moment, count(DISTINCT r.did) AS viewers
  FROM moments m JOIN runs r ON r.source = m.source AND r.s <= m.moment AND m.moment < r.e GROUP BY 1, 2)
SELECT source, CAST(moment AS DATE) AS day, viewers, moment AS peak_at
FROM counts QUALIFY row_number() OVER (PARTITION BY source, CAST(moment AS DATE) ORDER BY viewers DESC, moment) = 1
