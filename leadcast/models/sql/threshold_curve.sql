-- uses: predict_sessions, session_label
WITH cut_offs AS (
    SELECT DISTINCT
        score AS threshold,
        count(*) OVER (ORDER BY score DESC) AS flagged,
        (sum(is_action) OVER (ORDER BY score DESC))::BIGINT AS tp,
        sum(is_action) OVER () AS positives
    FROM predict_sessions
    JOIN session_label USING (session_id)
)
SELECT
    threshold,
    flagged,
    tp,
    tp / flagged AS precision_score,
    if(positives = 0, 0, tp / positives) AS recall_score,
    2 * tp / (flagged + positives) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM cut_offs
