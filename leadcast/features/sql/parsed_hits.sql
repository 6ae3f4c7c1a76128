-- uses: extract_item_brand, extract_utm, flag_actions
SELECT hits.*, item, brand, utm_source AS source, is_action
FROM hits
JOIN extract_item_brand USING (row_no)
JOIN extract_utm USING (row_no)
JOIN flag_actions USING (row_no)
