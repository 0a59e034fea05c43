-- parsed ad log: lines with at least 85 comma-separated fields, numbers read or 0
log AS (
  SELECT
    f[1] AS sessionid,
    CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[2]) AS INTEGER), 0) ELSE 0 END AS advertisersid,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[3]) AS INTEGER), 0) ELSE 0 END AS adorderid,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[5]) AS INTEGER), 0) ELSE 0 END AS adplatformproviderid,
    CASE WHEN regexp_full_match(trim(f[9]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[9]) AS INTEGER), 0) ELSE 0 END AS requestmode,
    f[12] AS requestdate,
    f[14] AS appid,
    f[15] AS appname,
    f[17] AS device,
    CASE WHEN regexp_full_match(trim(f[18]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[18]) AS INTEGER), 0) ELSE 0 END AS client,
    f[25] AS provincename,
    f[26] AS cityname,
    f[28] AS ispname,
    f[30] AS networkmannername,
    CASE WHEN regexp_full_match(trim(f[31]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[31]) AS INTEGER), 0) ELSE 0 END AS iseffective,
    CASE WHEN regexp_full_match(trim(f[32]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[32]) AS INTEGER), 0) ELSE 0 END AS isbilling,
    CASE WHEN regexp_full_match(trim(f[33]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[33]) AS INTEGER), 0) ELSE 0 END AS adspacetype,
    f[34] AS adspacetypename,
    CASE WHEN regexp_full_match(trim(f[36]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[36]) AS INTEGER), 0) ELSE 0 END AS processnode,
    CASE WHEN regexp_full_match(trim(f[40]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[40]) AS INTEGER), 0) ELSE 0 END AS isbid,
    CASE WHEN TRY_CAST(trim(f[42]) AS DOUBLE) IS NULL OR isnan(TRY_CAST(trim(f[42]) AS DOUBLE)) THEN 0.0 ELSE TRY_CAST(trim(f[42]) AS DOUBLE) END AS winprice,
    CASE WHEN regexp_full_match(trim(f[43]), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(f[43]) AS INTEGER), 0) ELSE 0 END AS iswin,
    f[47] AS imei,
    f[48] AS mac,
    f[49] AS idfa,
    f[50] AS openudid,
    f[51] AS androidid,
    f[62] AS imeimd5,
    f[63] AS macmd5,
    f[64] AS idfamd5,
    f[65] AS openudidmd5,
    f[66] AS androididmd5,
    f[67] AS imeisha1,
    f[68] AS macsha1,
    f[69] AS idfasha1,
    f[70] AS openudidsha1,
    f[71] AS androididsha1,
    CASE WHEN TRY_CAST(trim(f[76]) AS DOUBLE) IS NULL OR isnan(TRY_CAST(trim(f[76]) AS DOUBLE)) THEN 0.0 ELSE TRY_CAST(trim(f[76]) AS DOUBLE) END AS adpayment,
    f[81] AS keywords
  FROM (SELECT string_split(line, ',') AS f FROM ad_log_lines)
  WHERE len(f) >= 85)
