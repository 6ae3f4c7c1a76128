-- uses: csv_fields
SELECT
    as_whole[1] AS row_no,
    f[2] AS session_id,
    f[3] AS client_id,
    as_date[4] AS visit_date,
    f[5] AS visit_time,
    TRY_CAST(as_whole[6] AS INT) AS visit_number,
    f[7] AS utm_source,
    f[8] AS utm_medium,
    f[9] AS utm_campaign,
    f[10] AS utm_adcontent,
    f[11] AS utm_keyword,
    f[12] AS device_category,
    f[13] AS device_os,
    f[14] AS device_brand,
    f[15] AS device_model,
    f[16] AS device_screen_resolution,
    f[17] AS device_browser,
    f[18] AS geo_country,
    f[19] AS geo_city
FROM csv_fields
WHERE kind = 'sessions' AND len(f) = 19 AND row_no IS NOT NULL AND session_id IS NOT NULL
    AND (f[4] IS NULL) = (visit_date IS NULL)
    AND (f[6] IS NULL) = (visit_number IS NULL)
