-- uses: attach_label
SELECT *, max(class_rows) OVER () / class_rows AS weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY is_action) AS class_rows
    FROM attach_label
    WHERE is_action IS NOT NULL
)
