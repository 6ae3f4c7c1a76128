-- uses: current_sessions
SELECT
    utm_medium,
    device_category,
    geo_city,
    count(*) AS session_count,
    count(DISTINCT client_id) AS client_count,
    count(is_action) AS labelled,
    sum(converts)::BIGINT AS conversions,
    avg(is_action) AS conversion_rate
FROM current_sessions
GROUP BY CUBE (utm_medium, device_category, geo_city)
HAVING session_count > 0
