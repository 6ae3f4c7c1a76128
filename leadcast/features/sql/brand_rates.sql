-- uses: raw_rates
SELECT * FROM raw_rates WHERE feature_family = 'brand'
