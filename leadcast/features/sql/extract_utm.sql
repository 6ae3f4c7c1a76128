SELECT
    row_no,
    session_id,
    nullif(regexp_extract(tail, '(?:^|[^\pL\pN_])utm_source[\pL\pN_]*=([^&]*)', 1), '')
        AS utm_source,
    nullif(regexp_extract(tail, '(?:^|[^\pL\pN_])utm_medium[\pL\pN_]*=([^&]*)', 1), '')
        AS utm_medium
FROM (SELECT *, string_split(hit_page_path, '?')[2] AS tail FROM hits)
