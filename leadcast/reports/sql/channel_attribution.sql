-- uses: client_visits
WITH touches AS (
    SELECT
        touch.utm_source,
        touch.utm_medium,
        touch.place = min(touch.place) OVER per_conversion AS is_first,
        touch.place = won.place AS is_last,
        1 / count(*) OVER per_conversion AS credit
    FROM client_visits AS won
    JOIN client_visits AS touch
        ON touch.client_id = won.client_id
        AND touch.place <= won.place
        AND won.visit_date - touch.visit_date <= 30
    WHERE won.converts = 1
    WINDOW per_conversion AS (PARTITION BY won.session_id)
)
SELECT
    utm_source,
    utm_medium,
    count(*) FILTER (is_first) AS first_touch,
    count(*) FILTER (is_last) AS last_touch,
    sum(credit) AS linear_credit
FROM touches
GROUP BY ALL
