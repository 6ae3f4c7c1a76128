-- uses: parsed_hits, hit_features
WITH rates AS (
    SELECT
        hit_date,
        session_id,
        if(source IN ('google_poisk', 'google_poisk_web'), 'google', source) AS source_name,
        avg(is_action) AS rate
    FROM parsed_hits
    WHERE session_id IS NOT NULL AND hit_date IS NOT NULL AND source IS NOT NULL
    GROUP BY hit_date, session_id, source
)
SELECT
    hit_date,
    source_name,
    count(DISTINCT session_id) AS session_count,
    round(sum(rate), 9) AS rate_total,
    CASE
        WHEN source_name IN ('yandex_poisk', 'yandex_poisk_web', 'dzen', 'vk', 'fb') THEN 'denied'
        WHEN rate_total > 1 THEN 'kept'
        ELSE 'pruned'
    END AS verdict,
    source_name IN (SELECT feature_name FROM hit_features WHERE feature_family = 'source')
        AS kept_overall
FROM rates
GROUP BY hit_date, source_name
