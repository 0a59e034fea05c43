-- each row's non-empty device ids, upper-cased and prefixed, in priority order
ids AS (
  SELECT *, list_filter([
      CASE WHEN imei <> '' THEN 'IM:' || upper(imei) END,
      CASE WHEN idfa <> '' THEN 'DF:' || upper(idfa) END,
      CASE WHEN mac <> '' THEN 'MC:' || upper(mac) END,
      CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END,
      CASE WHEN openudid <> '' THEN 'OU:' || upper(openudid) END,
      CASE WHEN imeimd5 <> '' THEN 'IMM:' || upper(imeimd5) END,
      CASE WHEN idfamd5 <> '' THEN 'DFM:' || upper(idfamd5) END,
      CASE WHEN macmd5 <> '' THEN 'MCM:' || upper(macmd5) END,
      CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END,
      CASE WHEN openudidmd5 <> '' THEN 'OUM:' || upper(openudidmd5) END,
      CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END,
      CASE WHEN idfasha1 <> '' THEN 'DFS:' || upper(idfasha1) END,
      CASE WHEN macsha1 <> '' THEN 'MCS:' || upper(macsha1) END,
      CASE WHEN androididsha1 <> '' THEN 'ADS:' || upper(androididsha1) END,
      CASE WHEN openudidsha1 <> '' THEN 'OUS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL) AS user_ids
  FROM log)
