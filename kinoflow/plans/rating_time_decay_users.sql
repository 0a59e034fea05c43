WITH {watch_scores}, {quartile_ratings},
decayed AS (
  SELECT did, video_id, greatest(1.0, rating * pow(0.98, (SELECT CAST(max(day) AS DATE) FROM rated)
                                                         - CAST(day AS DATE))) AS decayed
  FROM rated),
tags AS (
  SELECT DISTINCT media_id, trim(t) AS tag
  FROM (SELECT media_id, unnest(string_split(tag, ',')) AS t FROM media_catalog) WHERE trim(t) <> ''),
scored AS (
  SELECT did, tag, count(*) AS titles, round(sum(decayed), 6) AS score
  FROM decayed JOIN tags ON video_id = media_id GROUP BY did, tag)
SELECT did, tag, titles, score, score / sum(score) OVER (PARTITION BY did) AS share,
       CAST(row_number() OVER (PARTITION BY did ORDER BY score DESC, tag) AS INTEGER) AS rank
FROM scored
