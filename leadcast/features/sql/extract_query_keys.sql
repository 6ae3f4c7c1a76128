SELECT
    row_no,
    session_id,
    regexp_extract_all(string_split(hit_page_path, '?')[2], '[\pL\pN_]{2,}=') AS query_keys
FROM hits
