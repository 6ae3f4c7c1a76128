-- uses: ingest_daily_sessions
SELECT
    * EXCLUDE (row_no, file_path, record_no),
    CASE
        WHEN batch_date IS NULL THEN 'kept'
        WHEN session_id IN (SELECT session_id FROM sessions) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM (FROM sessions UNION ALL BY NAME FROM ingest_daily_sessions)
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id
    ORDER BY batch_date DESC NULLS LAST, file_path DESC, record_no DESC, row_no DESC
)
