-- click samples with their 40 packed numbers (empty or unreadable pieces read as 0)
parsed AS (
  SELECT sample_id, CAST(label AS INTEGER) AS label,
         list_transform(range(40), lambda k: coalesce(TRY_CAST(string_split(features, '#')[k + 1] AS DOUBLE), 0.0)) AS v
  FROM ctr_samples)
