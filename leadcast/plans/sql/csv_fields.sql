WITH lines AS (
    SELECT 'sessions' AS kind, line_text || ',' AS terminated FROM sessions_csv
    UNION ALL
    SELECT 'hits', line_text || ',' FROM hits_csv
),
split AS (
    SELECT kind, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] AS texts
    FROM lines
    WHERE terminated ~ '(("([^"]|"")*"|[^",][^,]*|),)*'
        AND NOT starts_with(terminated, ',session_id,')
)
SELECT
    kind,
    [if(t IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, t) FOR t IN texts] AS f,
    [if(t ~ '[+-]?\d+(\.0+)?', TRY_CAST(t AS BIGINT), NULL) FOR t IN texts] AS as_whole,
    [if(t ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', TRY_CAST(t AS DOUBLE), NULL) FOR t IN texts]
        AS as_number,
    [if(t ~ '\d{4}-\d\d-\d\d', TRY_CAST(t AS DATE), NULL) FOR t IN texts] AS as_date
FROM split
