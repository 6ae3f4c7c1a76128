-- uses: parsed_hits
WITH visits AS (
    SELECT
        session_id,
        count(*) AS hit_count,
        count(DISTINCT hit_date) AS date_count,
        count(DISTINCT string_split(hit_page_path, '?')[1]) AS page_count,
        sum(is_action)::BIGINT AS action_count,
        count(*) / sum(count(*)) OVER () AS hit_share
    FROM parsed_hits
    WHERE session_id IS NOT NULL
    GROUP BY session_id
),
large_enough AS (
    SELECT hit_count
    FROM visits
    QUALIFY 100 * count(*) OVER (ORDER BY hit_count) >= 99 * count(*) OVER ()
)
SELECT *
FROM (SELECT *, (SELECT min(hit_count) FROM large_enough) AS cutoff FROM visits)
WHERE hit_count > cutoff
