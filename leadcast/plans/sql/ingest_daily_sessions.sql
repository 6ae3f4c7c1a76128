-- uses: daily_records
SELECT
    file_path,
    record_no,
    batch_date,
    f['session_id'] AS session_id,
    f['client_id'] AS client_id,
    TRY_CAST(regexp_extract(f['visit_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS visit_date,
    f['visit_time'] AS visit_time,
    TRY_CAST(regexp_extract(f['visit_number'], '^[+-]?\d+(\.0+)?$') AS INT) AS visit_number,
    f['utm_source'] AS utm_source,
    f['utm_medium'] AS utm_medium,
    f['utm_campaign'] AS utm_campaign,
    f['utm_adcontent'] AS utm_adcontent,
    f['utm_keyword'] AS utm_keyword,
    f['device_category'] AS device_category,
    f['device_os'] AS device_os,
    f['device_brand'] AS device_brand,
    f['device_model'] AS device_model,
    f['device_screen_resolution'] AS device_screen_resolution,
    f['device_browser'] AS device_browser,
    f['geo_country'] AS geo_country,
    f['geo_city'] AS geo_city
FROM daily_records
WHERE file_kind = 'sessions' AND session_id IS NOT NULL
