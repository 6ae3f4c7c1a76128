-- uses: current_sessions
WITH campaigns AS (
    SELECT
        utm_source,
        utm_medium,
        utm_campaign,
        count(*) AS n,
        sum(is_action)::BIGINT AS conversions,
        avg(is_action) AS p,
        1.96::DOUBLE AS z
    FROM current_sessions
    WHERE is_action IS NOT NULL
    GROUP BY utm_source, utm_medium, utm_campaign
),
intervals AS (
    SELECT
        *,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS spread,
        sum(conversions) OVER () / sum(n) OVER () AS site_rate
    FROM campaigns
)
SELECT
    utm_source,
    utm_medium,
    utm_campaign,
    n AS session_count,
    conversions,
    p AS conversion_rate,
    if(p = 0, 0, centre - spread) AS rate_low,
    if(p = 1, 1, centre + spread) AS rate_high,
    CASE
        WHEN rate_low > site_rate THEN 'better'
        WHEN rate_high < site_rate THEN 'worse'
        ELSE 'unclear'
    END AS verdict
FROM intervals
