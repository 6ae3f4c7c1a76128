SELECT
    min(row_no) AS row_no,
    session_id,
    hit_number,
    hit_page_path,
    event_action,
    first(hit_date ORDER BY row_no) FILTER (hit_date IS NOT NULL) AS hit_date,
    first(hit_time ORDER BY row_no) FILTER (hit_time IS NOT NULL) AS hit_time,
    first(hit_referer ORDER BY row_no) FILTER (hit_referer IS NOT NULL) AS hit_referer,
    count(*) AS copies
FROM hits
GROUP BY
    session_id, hit_number, hit_page_path, event_action,
    CASE WHEN session_id IS NULL OR hit_number IS NULL THEN row_no END
