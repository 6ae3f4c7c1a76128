-- uses: parsed_hits
WITH tokens AS (
    SELECT session_id, utm_source AS token
    FROM sessions
    QUALIFY row_no = max(row_no) OVER (PARTITION BY session_id)
),
tagged AS (
    SELECT DISTINCT token, session_id, source
    FROM tokens
    JOIN parsed_hits USING (session_id)
    WHERE token IS NOT NULL AND source IS NOT NULL
),
per_token AS (
    SELECT
        token,
        count(DISTINCT session_id) AS tagged_sessions,
        count(DISTINCT source) AS source_count
    FROM tagged
    GROUP BY token
)
SELECT
    token,
    source AS source_name,
    tagged_sessions,
    count(*) AS matching_sessions,
    source_count,
    count(*) / tagged_sessions AS confidence
FROM tagged
JOIN per_token USING (token)
GROUP BY token, source, tagged_sessions, source_count
QUALIFY row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, source) = 1
