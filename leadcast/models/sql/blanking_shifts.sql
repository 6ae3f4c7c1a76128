-- uses: split_outcomes
-- How far a row's leaf index moves in a tree when one input is blanked.
SELECT row_no, tree_id, feature_family, feature_name, sum(blank_bit - own_bit)::INT AS shift
FROM split_outcomes
WHERE model_name = 'last'
GROUP BY ALL
