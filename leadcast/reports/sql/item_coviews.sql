-- uses: extract_item_brand
WITH seen AS (
    SELECT session_id, item, count(*) OVER (PARTITION BY item) AS viewers
    FROM extract_item_brand
    WHERE session_id IS NOT NULL AND item IS NOT NULL
    GROUP BY session_id, item
)
SELECT
    a.item AS item_a,
    b.item AS item_b,
    count(*) AS sessions_both,
    a.viewers AS sessions_a,
    b.viewers AS sessions_b,
    count(*) / (a.viewers + b.viewers - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT session_id) FROM seen) / (a.viewers * b.viewers) AS lift
FROM seen AS a
JOIN seen AS b ON a.session_id = b.session_id AND a.item < b.item
GROUP BY a.item, b.item, a.viewers, b.viewers
HAVING count(*) >= 2
