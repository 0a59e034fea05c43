WITH {ad_log}, {ad_user_ids}
SELECT sessionid, user_ids, user_ids[1] AS first_id FROM ids WHERE len(user_ids) > 0
