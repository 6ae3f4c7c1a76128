-- uses: parsed_hits
WITH runs AS (
    SELECT *
    FROM parsed_hits
    WHERE session_id IS NOT NULL AND hit_number IS NOT NULL AND event_action IS NOT NULL
    QUALIFY event_action IS DISTINCT FROM
        lag(event_action) OVER (PARTITION BY session_id ORDER BY hit_number, row_no)
),
visits AS (
    SELECT
        [NULL, NULL, NULL] || list(event_action ORDER BY hit_number, row_no) AS padded,
        list_position(list(is_action ORDER BY hit_number, row_no), 1) AS first_target
    FROM runs
    GROUP BY session_id
)
SELECT
    padded[first_target] AS third_last,
    padded[first_target + 1] AS second_last,
    padded[first_target + 2] AS last_action,
    padded[first_target + 3] AS target_action,
    count(*) AS session_count,
    count(*) / sum(count(*)) OVER () AS session_share
FROM visits
WHERE first_target IS NOT NULL
GROUP BY 1, 2, 3, 4
