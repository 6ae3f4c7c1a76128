-- uses: session_features
WITH tests AS (
    SELECT
        model_name,
        tree_id,
        unnest(splits, max_depth := 2),
        1 << (generate_subscripts(splits, 1) - 1) AS place_value
    FROM model_trees
)
SELECT
    row_no,
    model_name,
    tree_id,
    feature_family,
    feature_name,
    place_value * coalesce(CASE feature_family
        WHEN 'numeric' THEN visit_number > border
        WHEN 'category' THEN list_contains(levels, CASE feature_name
            WHEN 'utm_source' THEN utm_source
            WHEN 'utm_medium' THEN utm_medium
            WHEN 'utm_campaign' THEN utm_campaign
            WHEN 'utm_adcontent' THEN utm_adcontent
            WHEN 'utm_keyword' THEN utm_keyword
            WHEN 'device_category' THEN device_category
            WHEN 'device_os' THEN device_os
            WHEN 'device_brand' THEN device_brand
            WHEN 'device_model' THEN device_model
            WHEN 'device_screen_resolution' THEN device_screen_resolution
            WHEN 'device_browser' THEN device_browser
            WHEN 'geo_country' THEN geo_country
            WHEN 'geo_city' THEN geo_city
        END)
        ELSE coalesce([
            r.rate FOR r IN rates
            IF r.feature_family = feature_family AND r.feature_name = feature_name
        ][1], 0) > border
    END, false)::INT AS own_bit,
    place_value * (CASE feature_family
        WHEN 'numeric' THEN false
        WHEN 'category' THEN list_contains(levels, '(none)')
        ELSE 0 > border
    END)::INT AS blank_bit
FROM session_features, tests
