WITH named AS (
    SELECT
        *,
        regexp_extract(file_path, '(^|/)ga_(sessions|hits)_new_(\d{4}-\d\d-\d\d)\.json$',
            ['start', 'kind', 'day']) AS name,
        TRY_CAST(name['day'] AS DATE) AS batch_date,
        if(batch_date IS NULL, NULL, name['kind']) AS file_kind
    FROM daily_files
),
opened AS (
    SELECT *, json_extract(TRY_CAST(body AS JSON), '/' || batch_date) AS held FROM named
)
SELECT
    file_path,
    file_kind,
    batch_date,
    CASE WHEN json_type(held) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(held, '$[*]'))
        THEN json_extract(held, '$[*]')
    END AS records
FROM opened
