SELECT
    row_no,
    session_id,
    nullif(array_to_string(regexp_extract_all(
        string_split(string_split(string_split(hit_page_path, '?')[1], 'cars')[2], 'all')[2],
        '[\pL\pN_-]+[/-][\pL\pN_-]+'
    ), ''), '') AS item,
    string_split(item, '/')[1] AS brand
FROM hits
