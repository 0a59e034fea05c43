-- one rating above 0 per reader and book; only digits of each piece count
book_pieces AS (
  SELECT list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '[^0-9]', '', 'g')) AS p FROM book_rating_lines),
book_ratings AS (
  SELECT CAST(p[1] AS BIGINT) AS reader_id, CAST(p[2] AS BIGINT) AS book_id, max(CAST(p[3] AS BIGINT)) AS rating
  FROM book_pieces
  WHERE len(p) = 3 AND length(p[1]) BETWEEN 1 AND 18 AND length(p[2]) BETWEEN 1 AND 18 AND length(p[3]) BETWEEN 1 AND 18
    AND try_cast(p[3] AS BIGINT) > 0
  GROUP BY 1, 2)
