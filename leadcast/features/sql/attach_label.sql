-- uses: session_label
SELECT row_no, session_id, is_action FROM sessions LEFT JOIN session_label USING (session_id)
