-- uses: merge_source_aliases
SELECT *
FROM merge_source_aliases
WHERE feature_name NOT IN ('yandex_poisk', 'yandex_poisk_web', 'dzen', 'vk', 'fb')
