WITH {ad_log}, {app_dict}, {ad_row_tags}
SELECT DISTINCT sessionid, unnest(keyword_tags) AS tag FROM row_tags
