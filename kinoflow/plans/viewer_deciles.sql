WITH {valid_plays},
totals AS (SELECT did, CAST(sum(dur_sec) AS BIGINT) AS seconds FROM valid GROUP BY did)
SELECT did, seconds, CAST(ntile(10) OVER (ORDER BY seconds DESC, did) AS INTEGER) AS decile,
       percent_rank() OVER (ORDER BY seconds DESC) AS percent_rank
FROM totals
