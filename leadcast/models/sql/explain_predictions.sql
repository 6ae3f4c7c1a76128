-- uses: blanking_shifts, tree_leaves, predict_sessions
-- A tree has at most three inputs. Missing ones shift nothing, and so change no Shapley value.
WITH games AS (
    SELECT
        *,
        list(shift) OVER (
            PARTITION BY row_no, tree_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS other_shifts,
        coalesce(other_shifts[1], 0) AS a,
        coalesce(other_shifts[2], 0) AS b
    FROM blanking_shifts
    JOIN predict_sessions USING (row_no)
    WHERE prediction = 1
)
SELECT
    row_no,
    feature_family,
    feature_name,
    session_id,
    sum(
        (leaf_values[leaf] - leaf_values[leaf + shift]) / 3
        + (leaf_values[leaf + a] - leaf_values[leaf + a + shift]) / 6
        + (leaf_values[leaf + b] - leaf_values[leaf + b + shift]) / 6
        + (leaf_values[leaf + a + b] - leaf_values[leaf + a + b + shift]) / 3
    ) AS contribution
FROM games
JOIN tree_leaves USING (row_no, tree_id)
JOIN model_trees USING (tree_id)
GROUP BY ALL
HAVING abs(contribution) > 1e-9
