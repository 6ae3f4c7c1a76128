-- uses: csv_fields
SELECT
    as_whole[1] AS row_no,
    f[2] AS session_id,
    as_date[3] AS hit_date,
    as_number[4] AS hit_time,
    TRY_CAST(as_whole[5] AS INT) AS hit_number,
    f[6] AS hit_type,
    f[7] AS hit_referer,
    f[8] AS hit_page_path,
    f[9] AS event_category,
    f[10] AS event_action,
    f[11] AS event_label,
    as_number[12] AS event_value
FROM csv_fields
WHERE kind = 'hits' AND len(f) = 12 AND row_no IS NOT NULL AND session_id IS NOT NULL
    AND (f[3] IS NULL) = (hit_date IS NULL)
    AND (f[4] IS NULL) = (hit_time IS NULL)
    AND (f[5] IS NULL) = (hit_number IS NULL)
    AND (f[12] IS NULL) = (event_value IS NULL)
