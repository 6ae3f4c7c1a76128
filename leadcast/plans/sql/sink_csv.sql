-- uses: dedupe_predictions
SELECT * FROM dedupe_predictions
