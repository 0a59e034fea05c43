-- the slot, app, device and keyword tags of every parsed row
row_tags AS (
  SELECT l.*,
    list_filter([CASE WHEN adspacetype > 0 THEN 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') END,
                 CASE WHEN adspacetypename <> '' THEN 'LN' || adspacetypename END], lambda x: x IS NOT NULL) AS slot_tags,
    list_filter([CASE WHEN appname <> '' THEN 'APP' || appname
                      WHEN d.dict_name IS NOT NULL THEN 'APP' || d.dict_name END,
                 CASE WHEN adplatformproviderid > 0 THEN 'CN' || CAST(adplatformproviderid AS VARCHAR) END],
                lambda x: x IS NOT NULL) AS app_tags,
    list_filter([CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END,
                 CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                      WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END,
                 CASE ispname WHEN '移动' THEN 'D0003001' WHEN '联通' THEN 'D0003002' WHEN '电信' THEN 'D0003003' ELSE 'D0003004' END,
                 CASE WHEN device <> '' THEN 'DN' || device END,
                 CASE WHEN provincename <> '' THEN 'ZP' || provincename END,
                 CASE WHEN cityname <> '' THEN 'ZC' || cityname END], lambda x: x IS NOT NULL) AS device_tags,
    list_transform(list_filter(list_transform(string_split(keywords, '|'), lambda x: trim(x)),
                               lambda x: length(x) BETWEEN 3 AND 8 AND x NOT IN ('Keyword', '空格词')),
                   lambda x: 'K' || x) AS keyword_tags
  FROM log l LEFT JOIN dict d ON d.appid = l.appid)
