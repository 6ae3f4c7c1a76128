-- uses: session_features
WITH judged AS (
    SELECT
        is_action,
        feature_family,
        len([r FOR r IN rates IF feature_family IN ('any', r.feature_family)]) > 0 AS flagged
    FROM session_features, unnest(['source', 'item', 'brand', 'any']) AS listed (feature_family)
)
SELECT
    feature_family,
    count(*) FILTER (is_action = 1 AND flagged) AS tp,
    count(*) FILTER (is_action = 0 AND flagged) AS fp,
    count(*) FILTER (is_action = 1 AND NOT flagged) AS fn,
    count(*) FILTER (is_action = 0 AND NOT flagged) AS tn,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM (VALUES ('source'), ('item'), ('brand'), ('any')) AS families (feature_family)
LEFT JOIN judged USING (feature_family)
GROUP BY feature_family
