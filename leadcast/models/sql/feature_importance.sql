-- uses: blanking_shifts, tree_leaves, predict_sessions
WITH changes AS (
    SELECT
        row_no,
        feature_family,
        feature_name,
        sum(leaf_values[leaf + shift] - leaf_values[leaf]) AS change
    FROM blanking_shifts
    JOIN tree_leaves USING (row_no, tree_id)
    JOIN model_trees USING (tree_id)
    GROUP BY ALL
),
per_input AS (
    SELECT
        feature_family,
        feature_name,
        avg(abs(change)) AS change,
        count(*) FILTER ((round(score + change, 9) > 0) != (score > 0)) AS flipped
    FROM changes
    JOIN predict_sessions USING (row_no)
    GROUP BY ALL
)
SELECT
    feature_family,
    feature_name,
    coalesce(change, 0) AS mean_change,
    coalesce(flipped, 0) AS flipped_rows,
    (row_number() OVER (ORDER BY round(mean_change, 9) DESC, feature_no))::INT AS importance_rank
FROM model_features
LEFT JOIN per_input USING (feature_family, feature_name)
WHERE model_name = 'last'
