-- uses: category_levels, session_label
WITH training AS (
    SELECT row_no, is_action
    FROM sessions
    JOIN session_label USING (session_id)
    WHERE visit_date < DATE '2024-06-01'
)
SELECT
    feature_name,
    level_value,
    count(is_action) AS train_rows,
    count(*) FILTER (is_action = 1) AS positives,
    (positives + 10 * (SELECT coalesce(avg(is_action), 0) FROM training)) / (train_rows + 10)
        AS encoded
FROM category_levels
LEFT JOIN training USING (row_no)
GROUP BY feature_name, level_value
