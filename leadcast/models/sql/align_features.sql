-- uses: session_features, category_levels
WITH inputs AS (SELECT * FROM model_features WHERE model_name = 'last'),
categories AS (
    SELECT row_no, list(level_value ORDER BY feature_no) AS category_values
    FROM category_levels
    JOIN inputs USING (feature_name)
    WHERE feature_family = 'category'
    GROUP BY row_no
),
keyed AS (
    SELECT
        *,
        map_from_entries([(r.feature_family || ':' || r.feature_name, r.rate) FOR r IN rates])
            AS own,
        (
            SELECT list(feature_family || ':' || feature_name ORDER BY feature_no)
            FROM inputs
            WHERE feature_family IN ('source', 'item', 'brand')
        ) AS wanted
    FROM session_features
)
SELECT
    row_no,
    session_id,
    visit_number,
    coalesce(category_values, []) AS category_values,
    [coalesce(own[name], 0) FOR name IN coalesce(wanted, [])] AS rate_values
FROM keyed
LEFT JOIN categories USING (row_no)
