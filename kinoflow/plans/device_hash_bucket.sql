-- 32-bit string hash h = 31 * h + code unit, then abs(h) % 100 with a 32-bit abs
WITH d AS (SELECT DISTINCT did FROM play_log WHERE did IS NOT NULL),
h AS (
  SELECT did, list_reduce(list_prepend(CAST(0 AS BIGINT),
             list_transform(string_split(did, ''), lambda c: CAST(unicode(c) AS BIGINT))),
           lambda acc, u: (acc * 31 + u) % 4294967296) AS hu
  FROM d),
s AS (SELECT did, CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END AS hs FROM h)
SELECT did, CAST((CASE WHEN hs = -2147483648 THEN hs ELSE abs(hs) END) % 100 AS INTEGER) AS bucket FROM s
