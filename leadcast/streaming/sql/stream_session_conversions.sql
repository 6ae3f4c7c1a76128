-- uses: parsed_hits
SELECT
    parsed_hits.row_no AS hit_row_no,
    sessions.row_no AS session_row_no,
    session_id,
    event_action,
    item,
    utm_source,
    utm_medium,
    utm_campaign
FROM parsed_hits
JOIN sessions USING (session_id)
WHERE is_action = 1 AND hit_date - visit_date IN (0, 1)
