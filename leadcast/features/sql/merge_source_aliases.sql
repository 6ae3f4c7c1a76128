-- uses: source_rates
SELECT
    session_id,
    feature_family,
    if(feature_name IN ('google_poisk', 'google_poisk_web'), 'google', feature_name)
        AS feature_name,
    sum(rate) AS rate
FROM source_rates
GROUP BY ALL
