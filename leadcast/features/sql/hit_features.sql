-- uses: prune_sources, drop_sources, item_rates, brand_rates, session_label
SELECT * FROM prune_sources SEMI JOIN drop_sources USING (feature_name)
UNION ALL
SELECT * FROM item_rates
UNION ALL
SELECT * FROM brand_rates
UNION ALL
SELECT session_id, 'label', 'is_action', is_action FROM session_label
