-- uses: parsed_hits
WITH items AS (
    SELECT
        brand,
        item,
        count(DISTINCT session_id) AS session_count,
        count(DISTINCT session_id) FILTER (is_action = 1) AS action_sessions
    FROM parsed_hits
    WHERE session_id IS NOT NULL AND item IS NOT NULL
    GROUP BY ALL
)
SELECT
    brand,
    (row_number() OVER best_first)::INT AS item_rank,
    item,
    session_count,
    action_sessions,
    action_sessions / session_count AS action_rate
FROM items
WINDOW best_first AS (PARTITION BY brand ORDER BY action_sessions DESC, session_count DESC, item)
QUALIFY item_rank <= 3
