-- baskets: per upper-cased MAC, the sorted distinct film titles (spaces and commas removed)
-- played over 300 s on 2024-03-05; at least 10 characters when joined by '|'
baskets AS (
  SELECT * FROM (
    SELECT upper(mac) AS basket_user,
           list_sort(list(DISTINCT regexp_replace(name, '[ ,]', '', 'g'))) AS items
    FROM play_log
    WHERE partition_day = '2024-03-05' AND category = '电影' AND regexp_full_match(dur, '-?[0-9]+')
      AND CAST(dur AS BIGINT) > 300 AND video_id IS NOT NULL AND name <> ''
    GROUP BY 1)
  WHERE length(array_to_string(items, '|')) >= 10),
nb AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM baskets),
-- every non-empty subset of every basket, by bit mask
subsets AS (
  SELECT basket_user, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s
  FROM (SELECT basket_user, items, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS m FROM baskets)),
freq AS (
  SELECT s AS items, count(*) AS freq FROM subsets GROUP BY s
  HAVING count(*) / (SELECT n FROM nb) >= 0.001),
rules AS (
  SELECT list_filter(f.items, lambda x: x <> c) AS antecedent, c AS consequent,
         f.freq / a.freq AS confidence, f.freq / (SELECT n FROM nb) AS support,
         s.freq / (SELECT n FROM nb) AS consequent_support
  FROM (SELECT items, freq, unnest(items) AS c FROM freq WHERE len(items) >= 2) f
  JOIN freq a ON a.items = list_filter(f.items, lambda x: x <> f.c)
  JOIN freq s ON s.items = [f.c]
  WHERE f.freq / a.freq >= 0.01)
