-- uses: dedupe_predictions, current_sessions
SELECT visit_date AS batch_date, session_id, prediction
FROM dedupe_predictions
LEFT JOIN current_sessions USING (session_id)
