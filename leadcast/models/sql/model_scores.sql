-- uses: tree_leaves
SELECT model_name, row_no, round(sum(leaf_values[leaf]), 9) AS score, (score > 0)::INT AS prediction
FROM tree_leaves
JOIN model_trees USING (tree_id)
GROUP BY model_name, row_no
