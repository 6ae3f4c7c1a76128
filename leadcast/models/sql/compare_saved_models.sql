-- uses: model_scores, predict_sessions, session_features
WITH grouped AS (
    SELECT
        model_scores.*,
        is_action,
        predict_sessions.prediction AS baseline,
        unnest([device_category, NULL]) AS segment
    FROM model_scores
    JOIN session_features USING (row_no)
    JOIN predict_sessions USING (row_no)
    WHERE is_action IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM grouped
    WINDOW by_score AS (PARTITION BY model_name, segment ORDER BY score)
)
SELECT
    model_name,
    segment AS device_category,
    count(*) AS row_count,
    sum(is_action)::BIGINT AS positives,
    if(positives = 0, 0, 2 * sum(is_action * prediction) / (positives + sum(prediction))) AS f1,
    (sum(mid_rank * is_action) - positives * (positives + 1) / 2)
        / nullif(positives * (row_count - positives), 0) AS auc,
    avg(ln(1 + exp(if(is_action = 1, -score, score)))) AS log_loss,
    count(*) FILTER (prediction != baseline) AS disagreements
FROM ranked
GROUP BY model_name, segment
