WITH {valid_plays}, {offers}
SELECT did, vid, vip_state, mac, uid, name, source, dur_time, click_nums, click_daily_nums,
       frist_play_date, last_play_date, day
FROM daily WHERE day = '2024-03-05'
