-- uses: current_sessions
SELECT
    *,
    row_number() OVER (
        PARTITION BY client_id ORDER BY visit_date, visit_time NULLS FIRST, session_id
    ) AS place
FROM current_sessions
WHERE client_id IS NOT NULL AND visit_date IS NOT NULL
