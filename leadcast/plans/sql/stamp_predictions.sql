-- uses: dedupe_predictions
SELECT *, TIMESTAMPTZ '2024-08-01 00:00:00+00' AS date_time FROM dedupe_predictions
