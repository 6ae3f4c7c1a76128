-- uses: session_label
WITH last_entries AS (
    SELECT *
    FROM prediction_log
    WHERE session_id IS NOT NULL AND prediction IS NOT NULL AND date_time IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY date_time, session_id)
)
SELECT
    date_time,
    count(*) FILTER (is_action = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_action = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_action = 1 AND prediction != 1) AS fn,
    count(*) FILTER (is_action = 0 AND prediction != 1) AS tn,
    count(*) FILTER (is_action IS NULL) AS unlabelled,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
    if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM last_entries
LEFT JOIN session_label USING (session_id)
GROUP BY date_time
