-- uses: query_key_vocabulary
SELECT
    tag,
    coalesce(list(query_key ORDER BY query_key) FILTER (query_key IS NOT NULL), []) AS variants
FROM (VALUES ('utm_source'), ('utm_medium')) AS tags (tag)
LEFT JOIN query_key_vocabulary ON starts_with(query_key, tag)
GROUP BY tag
