-- uses: current_sessions, predict_sessions
SELECT
    visit_date,
    (row_number() OVER (PARTITION BY visit_date ORDER BY score DESC, session_id))::INT AS lead_rank,
    session_id,
    client_id,
    score
FROM current_sessions
JOIN predict_sessions USING (row_no, session_id)
WHERE visit_date IS NOT NULL AND client_id IS NOT NULL AND converts = 0
QUALIFY lead_rank <= 20
