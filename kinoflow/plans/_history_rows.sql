-- watch history rows of devices with an id, exact repeats once, and their entries
hrows AS (
  SELECT DISTINCT did, mac, uid, day, list_sort(map_entries(plays)) AS entries
  FROM watch_history WHERE did <> ''),
hist AS (
  SELECT did, mac, uid, e.key AS vid, e.value.name AS name, e.value.vip_state AS vip_state,
         e.value.dur_time AS dur_time, e.value.source AS source, e.value.click_nums AS click_nums,
         e.value.click_daily_nums AS click_daily_nums, e.value.frist_play_date AS frist_play_date,
         e.value.last_play_date AS last_play_date
  FROM (SELECT did, mac, uid, unnest(entries) AS e FROM hrows))
