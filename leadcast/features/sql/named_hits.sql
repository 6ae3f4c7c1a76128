-- uses: parsed_hits
SELECT *
FROM parsed_hits
UNPIVOT (feature_name FOR feature_family IN (source, item, brand))
WHERE session_id IS NOT NULL
