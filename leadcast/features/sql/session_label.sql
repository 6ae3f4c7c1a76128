-- uses: flag_actions
SELECT
    session_id,
    count(*) AS hit_count,
    sum(is_action)::BIGINT AS action_count,
    max(is_action) AS is_action
FROM flag_actions
WHERE session_id IS NOT NULL
GROUP BY session_id
