-- uses: named_hits
SELECT
    session_id,
    feature_family,
    feature_name,
    count(*) AS hit_count,
    sum(is_action)::BIGINT AS action_count,
    avg(is_action) AS rate
FROM named_hits
GROUP BY ALL
