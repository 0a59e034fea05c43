-- app dictionary: tab-separated lines of at least 5 fields, field 4 the id, field 1 the name
dict AS (
  SELECT f[5] AS appid, max(f[2]) AS dict_name
  FROM (SELECT string_split(line, chr(9)) AS f FROM app_dict)
  WHERE len(f) >= 5 GROUP BY f[5])
