SELECT recommendation_method, sum(n)::BIGINT AS clicks, count(*) AS distinct_items,
    count(*) / (SELECT count(*) FROM listed) AS coverage,
    max(p) AS top_share, sum(-p * log2(p)) AS entropy
FROM (
    SELECT recommendation_method, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY recommendation_method) AS p
    FROM member_events WHERE item_id IN (FROM listed) GROUP BY recommendation_method, item_id
)
GROUP BY recommendation_method
