-- uses: daily_records
SELECT
    file_path,
    record_no,
    batch_date,
    f['session_id'] AS session_id,
    TRY_CAST(regexp_extract(f['hit_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hit_date,
    TRY_CAST(f['hit_time'] AS DOUBLE) AS hit_time,
    TRY_CAST(regexp_extract(f['hit_number'], '^[+-]?\d+(\.0+)?$') AS INT) AS hit_number,
    f['hit_type'] AS hit_type,
    f['hit_referer'] AS hit_referer,
    f['hit_page_path'] AS hit_page_path,
    f['event_category'] AS event_category,
    f['event_action'] AS event_action,
    f['event_label'] AS event_label,
    TRY_CAST(f['event_value'] AS DOUBLE) AS event_value
FROM daily_records
WHERE file_kind = 'hits' AND session_id IS NOT NULL
