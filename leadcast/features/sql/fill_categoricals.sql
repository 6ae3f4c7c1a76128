SELECT * REPLACE (
    coalesce(utm_source, '(none)') AS utm_source,
    coalesce(utm_medium, '(none)') AS utm_medium,
    coalesce(utm_campaign, '(none)') AS utm_campaign,
    coalesce(utm_adcontent, '(none)') AS utm_adcontent,
    coalesce(utm_keyword, '(none)') AS utm_keyword,
    coalesce(device_category, '(none)') AS device_category,
    coalesce(device_os, '(none)') AS device_os,
    coalesce(device_brand, '(none)') AS device_brand,
    coalesce(device_model, '(none)') AS device_model,
    coalesce(device_screen_resolution, '(none)') AS device_screen_resolution,
    coalesce(device_browser, '(none)') AS device_browser,
    coalesce(geo_country, '(none)') AS geo_country,
    coalesce(geo_city, '(none)') AS geo_city
)
FROM sessions
