WITH h AS (
  SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host,
         regexp_extract(url, '[^/]*$') AS name
  FROM pages)
SELECT split_part(host, '.', 1) AS subject, name, count(*) AS hits
FROM h WHERE host <> '' GROUP BY 1, 2
