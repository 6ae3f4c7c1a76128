-- uses: project_features, session_label, hit_features
WITH listed AS (
    SELECT
        session_id,
        list(struct_pack(feature_family, feature_name, rate) ORDER BY feature_family, feature_name)
            AS rates
    FROM hit_features
    WHERE feature_family != 'label' AND rate > 0
    GROUP BY session_id
)
SELECT project_features.*, is_action, coalesce(rates, []) AS rates
FROM project_features
LEFT JOIN session_label USING (session_id)
LEFT JOIN listed USING (session_id)
