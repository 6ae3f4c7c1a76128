-- uses: client_visits
WITH clients AS (
    SELECT
        max(converts) AS has_converted,
        coalesce(min(visit_date) FILTER (converts = 1), (SELECT max(visit_date) FROM client_visits))
            - min(visit_date) AS duration
    FROM client_visits
    GROUP BY client_id
),
days AS (
    SELECT
        duration::INT AS day_no,
        (sum(count(*)) OVER (ORDER BY duration DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_converted = 1) AS converted,
        count(*) FILTER (has_converted = 0) AS censored
    FROM clients
    GROUP BY duration
)
SELECT *, product(1 - converted / at_risk) OVER (ORDER BY day_no) AS survival FROM days
