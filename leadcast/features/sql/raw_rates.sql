-- uses: named_hits
SELECT session_id, feature_family, feature_name, sum(is_action) / count(*) AS rate
FROM named_hits
GROUP BY ALL
