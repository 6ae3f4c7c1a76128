SELECT
    session_id,
    id,
    prediction,
    date_time,
    count(*) OVER (PARTITION BY session_id) AS log_rows,
    min(date_time) OVER (PARTITION BY session_id) AS first_scored_at
FROM prediction_log
WHERE session_id IS NOT NULL AND prediction IS NOT NULL AND date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY date_time DESC, id DESC) = 1
