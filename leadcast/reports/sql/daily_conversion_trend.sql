-- uses: current_sessions
WITH labelled AS (FROM current_sessions WHERE is_action IS NOT NULL AND visit_date IS NOT NULL),
spans AS (
    SELECT days.*, days.visit_date - labelled.visit_date AS age, is_action
    FROM (SELECT DISTINCT utm_medium, visit_date FROM labelled) AS days
    JOIN labelled USING (utm_medium)
)
SELECT
    utm_medium,
    visit_date,
    count(*) FILTER (age = 0) AS session_count,
    count(*) FILTER (age = 0 AND is_action = 1) AS conversions,
    avg(is_action) FILTER (age BETWEEN 0 AND 6) AS rate_7d,
    avg(is_action) FILTER (age BETWEEN 7 AND 13) AS previous_rate_7d
FROM spans
GROUP BY ALL
