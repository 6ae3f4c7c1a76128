-- uses: merge_source_aliases
SELECT *
FROM merge_source_aliases
QUALIFY round(sum(rate) OVER (PARTITION BY feature_name), 9) > 1
