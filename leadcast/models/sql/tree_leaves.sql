-- uses: split_outcomes
SELECT row_no, tree_id, 1 + sum(own_bit)::INT AS leaf FROM split_outcomes GROUP BY ALL
