-- uses: fill_categoricals, session_label
SELECT fill_categoricals.*, hit_count, is_action, coalesce(is_action, 0) AS converts
FROM fill_categoricals
LEFT JOIN session_label USING (session_id)
QUALIFY row_no = max(row_no) OVER (PARTITION BY session_id)
