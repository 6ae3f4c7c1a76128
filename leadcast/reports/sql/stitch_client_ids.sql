WITH RECURSIVE used AS (
    SELECT client_id, session_id, string_split(session_id, '.')[1] AS visitor
    FROM sessions
    WHERE client_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other FROM used AS a JOIN used AS b USING (visitor)
),
reached AS (
    SELECT client_id, other FROM links
    UNION
    SELECT reached.client_id, links.other FROM reached JOIN links ON links.client_id = reached.other
)
SELECT
    reached.client_id,
    min(other) AS person_id,
    count(DISTINCT other) AS group_clients,
    count(DISTINCT session_id) AS group_sessions
FROM reached
JOIN used ON used.client_id = reached.other
GROUP BY reached.client_id
