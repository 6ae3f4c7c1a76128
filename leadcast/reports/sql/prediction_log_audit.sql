-- uses: current_sessions
WITH audited AS (
    SELECT visit_date, count(prediction) AS entries, count(DISTINCT prediction) AS opinions
    FROM current_sessions
    LEFT JOIN prediction_log USING (session_id)
    GROUP BY session_id, visit_date
)
SELECT
    visit_date,
    count(*) AS session_count,
    sum(entries)::BIGINT AS log_rows,
    count(*) FILTER (entries = 0) AS unscored,
    count(*) FILTER (entries > 1) AS rescored,
    count(*) FILTER (opinions > 1) AS conflicting
FROM audited
GROUP BY visit_date
