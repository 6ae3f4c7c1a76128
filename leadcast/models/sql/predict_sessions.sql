-- uses: model_scores
SELECT row_no, session_id, score, prediction
FROM model_scores
JOIN sessions USING (row_no)
WHERE model_name = 'last'
