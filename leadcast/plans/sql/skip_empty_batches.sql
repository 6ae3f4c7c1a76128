-- uses: ingest_daily_sessions, ingest_daily_hits
SELECT *
FROM ingest_daily_sessions
SEMI JOIN ingest_daily_hits USING (batch_date)
