-- uses: parsed_hits
WITH visits AS (
    SELECT
        first(coalesce(string_split(hit_page_path, '?')[1], '(none)') ORDER BY hit_number, row_no)
            AS landing_page,
        count(DISTINCT hit_number) AS depth,
        max(is_action) AS is_action
    FROM parsed_hits
    WHERE session_id IS NOT NULL AND hit_number IS NOT NULL
    GROUP BY session_id
)
SELECT
    landing_page,
    count(*) AS session_count,
    count(*) FILTER (depth = 1) AS bounces,
    sum(is_action)::BIGINT AS conversions,
    avg(depth) AS mean_depth
FROM visits
GROUP BY landing_page
