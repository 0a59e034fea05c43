WITH {ad_log}, {app_dict},
flagged AS (
  SELECT coalesce(CASE WHEN l.appname <> '' THEN l.appname END, d.dict_name, '未知') AS appname,
         requestmode, processnode, iseffective, winprice, adpayment,
         iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 AS bid,
         NOT (iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0)
           AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AS win
  FROM log l LEFT JOIN dict d ON d.appid = l.appid
  WHERE l.appid <> '' OR l.appname <> '')
SELECT appname,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE bid) AS bids,
  count(*) FILTER (WHERE win) AS wins,
  coalesce(sum(CASE WHEN win THEN winprice / 1000 END), 0.0) AS spend,
  coalesce(sum(CASE WHEN win THEN adpayment / 1000 END), 0.0) AS cost,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
FROM flagged GROUP BY appname
