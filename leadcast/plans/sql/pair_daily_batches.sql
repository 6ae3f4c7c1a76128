-- uses: scan_daily_files, ingest_daily_sessions, ingest_daily_hits
WITH days AS (
    SELECT
        batch_date,
        count(*) FILTER (status = 'accepted' AND file_kind = 'sessions') AS session_files,
        count(*) FILTER (status = 'accepted' AND file_kind = 'hits') AS hit_files,
        count(*) FILTER (status = 'rejected') AS rejected_files
    FROM scan_daily_files
    WHERE status != 'ignored'
    GROUP BY batch_date
),
lonely AS (FROM ingest_daily_sessions ANTI JOIN ingest_daily_hits USING (batch_date, session_id)),
orphans AS (FROM ingest_daily_hits ANTI JOIN ingest_daily_sessions USING (batch_date, session_id)),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM ingest_daily_sessions WHERE batch_date = days.batch_date)
            AS session_records,
        (SELECT count(*) FROM ingest_daily_hits WHERE batch_date = days.batch_date) AS hit_records,
        (SELECT count(DISTINCT session_id) FROM lonely WHERE batch_date = days.batch_date)
            AS sessions_without_hits,
        (SELECT count(*) FROM orphans WHERE batch_date = days.batch_date) AS orphan_hits
    FROM days
)
SELECT
    *,
    CASE
        WHEN session_files = 0 THEN 'no_sessions'
        WHEN session_records = 0 OR hit_records = 0 THEN 'empty'
        ELSE 'score'
    END AS outcome
FROM counted
