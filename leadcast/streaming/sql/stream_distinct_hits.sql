SELECT DISTINCT session_id, hit_date, hit_number, hit_page_path, event_action
FROM hits
WHERE session_id IS NOT NULL AND hit_date IS NOT NULL AND hit_number IS NOT NULL
