SELECT session_id, arg_max(prediction, id) AS prediction
FROM prediction_log
WHERE session_id IS NOT NULL AND prediction IS NOT NULL
GROUP BY session_id
