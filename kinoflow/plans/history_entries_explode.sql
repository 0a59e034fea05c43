SELECT did, mac, day, e.key AS vid, e.value.name AS name, e.value.vip_state AS vip_state,
       e.value.dur_time AS dur_time, e.value.source AS source, e.value.click_nums AS click_nums,
       e.value.click_daily_nums AS click_daily_nums, e.value.frist_play_date AS frist_play_date,
       e.value.last_play_date AS last_play_date
FROM (SELECT did, mac, day, unnest(map_entries(plays)) AS e FROM watch_history)
