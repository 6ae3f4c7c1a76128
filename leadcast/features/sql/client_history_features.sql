-- uses: current_sessions
SELECT
    own.session_id,
    count(earlier.session_id) AS prior_sessions,
    count(*) FILTER (earlier.converts = 1) AS prior_conversions,
    count(*) FILTER (own.visit_date - earlier.visit_date <= 30) AS prior_sessions_30d,
    min(own.visit_date - earlier.visit_date)::INT AS days_since_visit,
    (min(own.visit_date - earlier.visit_date) FILTER (earlier.converts = 1))::INT
        AS days_since_conversion
FROM current_sessions AS own
LEFT JOIN current_sessions AS earlier
    ON earlier.client_id = own.client_id AND earlier.visit_date < own.visit_date
GROUP BY own.session_id
