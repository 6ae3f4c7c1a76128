SELECT
    timezone('UTC', visit_date + to_hours(TRY_CAST(visit_time[1:2] AS INT))) AS hour_start,
    coalesce(utm_medium, '(none)') AS utm_medium,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (visit_number = 1) AS first_visits
FROM sessions
WHERE visit_date IS NOT NULL AND visit_time ~ '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
GROUP BY ALL
