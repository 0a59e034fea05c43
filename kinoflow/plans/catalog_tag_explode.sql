SELECT DISTINCT media_id, t AS tag
FROM (SELECT media_id, trim(unnest(string_split(tag, ','))) AS t FROM media_catalog WHERE tag IS NOT NULL)
WHERE t <> ''
