-- uses: brand_rates
WITH own AS (
    SELECT session_id, map(list(feature_name), list(rate)) AS rates FROM brand_rates GROUP BY ALL
),
listed AS (
    SELECT *, (SELECT list_sort(list(DISTINCT feature_name)) FROM brand_rates) AS brands
    FROM sessions
    LEFT JOIN own USING (session_id)
)
SELECT
    row_no,
    session_id,
    [coalesce(rates[brand], 0) FOR brand IN coalesce(brands, [])] AS rate_values
FROM listed
