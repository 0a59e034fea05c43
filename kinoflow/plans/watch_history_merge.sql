WITH {valid_plays}, {offers}, {history_rows},
recs AS (
  SELECT did, vid, mac, uid, name, source, vip_state, dur_time, click_nums, click_daily_nums,
         frist_play_date, last_play_date FROM hist
  UNION ALL
  SELECT did, vid, mac, uid, name, source, vip_state, dur_time, click_nums, click_daily_nums,
         frist_play_date, last_play_date FROM daily
  WHERE day BETWEEN '2024-03-01' AND '2024-03-14'),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY did, vid ORDER BY last_play_date DESC NULLS LAST,
        vip_state DESC NULLS LAST, dur_time DESC NULLS LAST, mac DESC NULLS LAST,
        uid DESC NULLS LAST, name DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM recs) WHERE rn = 1),
totals AS (
  SELECT did, vid, CAST(sum(dur_time) AS BIGINT) AS dur_time, CAST(sum(click_nums) AS BIGINT) AS click_nums,
         CAST(sum(click_daily_nums) AS BIGINT) AS click_daily_nums,
         min(frist_play_date) AS frist_play_date, max(last_play_date) AS last_play_date
  FROM recs GROUP BY did, vid)
SELECT t.did, t.vid, b.mac, b.uid, b.name, b.source, b.vip_state, t.dur_time, t.click_nums,
       t.click_daily_nums, t.frist_play_date, t.last_play_date, '2024-03-14' AS day
FROM totals t JOIN best b ON b.did = t.did AND b.vid = t.vid
