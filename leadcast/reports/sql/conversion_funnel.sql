-- uses: current_sessions, parsed_hits
WITH steps AS (
    SELECT DISTINCT
        session_id,
        hit_number,
        CASE
            WHEN event_action = 'sub_submit_success' THEN 3
            WHEN is_action = 1 THEN 2
            WHEN item IS NOT NULL THEN 1
        END AS step
    FROM parsed_hits
    WHERE hit_number IS NOT NULL
),
looks AS (FROM steps WHERE step = 1),
starts AS (
    FROM steps
    SEMI JOIN looks ON looks.session_id = steps.session_id AND looks.hit_number < steps.hit_number
    WHERE step = 2
),
completions AS (
    FROM steps
    SEMI JOIN starts
        ON starts.session_id = steps.session_id AND starts.hit_number < steps.hit_number
    WHERE step = 3
)
SELECT
    device_category,
    count(*) AS session_count,
    count(*) FILTER (session_id IN (SELECT session_id FROM looks)) AS viewed,
    count(*) FILTER (session_id IN (SELECT session_id FROM starts)) AS started,
    count(*) FILTER (session_id IN (SELECT session_id FROM completions)) AS completed
FROM current_sessions
GROUP BY device_category
