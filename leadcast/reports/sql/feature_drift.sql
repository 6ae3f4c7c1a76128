-- uses: current_sessions, category_levels
WITH dated AS (
    SELECT row_no, date_trunc('month', visit_date)::DATE AS own_month FROM current_sessions
),
months AS (
    SELECT DISTINCT own_month AS visit_month, (own_month - INTERVAL 1 MONTH)::DATE AS month_before
    FROM dated
    WHERE month_before IN (SELECT own_month FROM dated)
),
shares AS (
    SELECT
        feature_name,
        visit_month,
        count(*) FILTER (own_month = visit_month) + 0.5::DOUBLE AS later,
        count(*) FILTER (own_month = month_before) + 0.5::DOUBLE AS earlier,
        later / sum(later) OVER (PARTITION BY feature_name, visit_month) AS p,
        earlier / sum(earlier) OVER (PARTITION BY feature_name, visit_month) AS q
    FROM months
    JOIN dated ON own_month BETWEEN month_before AND visit_month
    JOIN category_levels USING (row_no)
    GROUP BY feature_name, visit_month, level_value
)
SELECT
    feature_name,
    visit_month,
    count(*) AS level_count,
    count(*) FILTER (earlier = 0.5) AS new_levels,
    sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
