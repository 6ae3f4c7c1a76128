-- uses: category_levels, current_sessions
WITH per_level AS (
    SELECT
        session_id,
        row_no,
        is_action,
        feature_name,
        (coalesce(sum(is_action) OVER earlier, 0)::DOUBLE + 0.5) / (count(*) OVER earlier + 1)
            AS stat
    FROM current_sessions
    JOIN category_levels USING (row_no)
    WHERE is_action IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feature_name, level_value
        ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *
FROM per_level
PIVOT (max(stat) AS stat FOR feature_name IN (
    utm_source, utm_medium, utm_campaign, utm_adcontent, utm_keyword, device_category,
    device_os, device_brand, device_model, device_screen_resolution, device_browser,
    geo_country, geo_city
))
