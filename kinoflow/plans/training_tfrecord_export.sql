WITH {parsed_samples}
SELECT sample_id, label, CAST(v AS FLOAT[]) AS features FROM parsed
