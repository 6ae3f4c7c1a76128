-- uses: extract_query_keys
SELECT query_key, count(DISTINCT row_no) AS hit_count, count(DISTINCT session_id) AS session_count
FROM (SELECT row_no, session_id, unnest(query_keys) AS query_key FROM extract_query_keys)
GROUP BY query_key
