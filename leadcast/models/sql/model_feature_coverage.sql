-- uses: hit_features
WITH observed AS (
    SELECT
        unnest((SELECT list(DISTINCT model_name) FROM model_features)) AS model_name,
        feature_family,
        feature_name,
        count(*) AS sessions,
        count(*) FILTER (rate > 0) AS active
    FROM hit_features
    GROUP BY feature_family, feature_name
)
SELECT
    model_name,
    feature_family,
    feature_name,
    CASE WHEN feature_id IS NULL THEN 'unseen' WHEN sessions IS NULL THEN 'padded' ELSE 'shared' END
        AS status,
    coalesce(sessions, 0) AS session_count,
    coalesce(active, 0) AS active_sessions
FROM model_features
FULL JOIN observed USING (model_name, feature_family, feature_name)
WHERE feature_family IN ('source', 'item', 'brand')
