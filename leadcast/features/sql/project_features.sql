-- uses: fill_categoricals
SELECT * EXCLUDE (client_id, visit_date, visit_time) FROM fill_categoricals
