-- uses: parsed_hits, named_hits
WITH early AS (
    SELECT row_no, session_id
    FROM parsed_hits
    WHERE session_id IS NOT NULL AND hit_number IS NOT NULL
    QUALIFY max(is_action) OVER (PARTITION BY session_id ORDER BY hit_number) = 0
),
sized AS (SELECT row_no, count(*) OVER (PARTITION BY session_id) AS early_hits FROM early)
SELECT
    session_id,
    feature_family,
    feature_name,
    count(*) AS hit_count,
    count(*) / max(early_hits) AS hit_share
FROM named_hits
JOIN sized USING (row_no)
GROUP BY ALL
