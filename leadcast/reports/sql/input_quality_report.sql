WITH of_sessions AS (
    SELECT
        'sessions' AS table_name,
        count(*) AS total_rows,
        count(*) - count(DISTINCT session_id) AS repeated_session_id,
        (SELECT count(*) FROM sessions ANTI JOIN hits USING (session_id)) AS no_hits,
        count(*) - count(visit_date) AS null_visit_date,
        count(*) - count(*) FILTER (visit_time ~ '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AS bad_visit_time,
        count(*) - count(*) FILTER (visit_number >= 1) AS bad_visit_number,
        count(*) - count(*) FILTER (client_id ~ '\d+\.\d{10}') AS bad_client_id
    FROM sessions
),
of_hits AS (
    SELECT
        'hits' AS table_name,
        count(*) AS total_rows,
        count(*) - count(session_id) AS null_session_id,
        (SELECT count(session_id) FROM hits ANTI JOIN sessions USING (session_id)) AS orphan,
        count(hit_number || ':' || session_id) - count(DISTINCT hit_number || ':' || session_id)
            AS repeated_hit_number,
        count(*) - count(hit_date) AS null_hit_date,
        count(*) - count(nullif(hit_page_path, '')) AS missing_url,
        count(*) - count(nullif(event_action, '')) AS missing_action
    FROM hits
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (FROM of_sessions UNION ALL BY NAME FROM of_hits)
UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
