-- uses: client_visits
WITH cohorts AS (
    SELECT
        client_id,
        date_trunc('week', min(visit_date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM client_visits
    GROUP BY client_id
)
SELECT
    cohort_week,
    ((visit_date - cohort_week) // 7)::INT AS week_no,
    cohort_size,
    count(DISTINCT client_id) AS active_clients,
    count(DISTINCT client_id) FILTER (converts = 1) AS converting_clients,
    active_clients / cohort_size AS retention
FROM client_visits
JOIN cohorts USING (client_id)
GROUP BY 1, 2, 3
