SELECT recommendation_method,
    (row_number() OVER (
        PARTITION BY recommendation_method ORDER BY clickers DESC, clicks DESC, item_id
    ))::INT AS place,
    item_id, clickers, clicks
FROM (
    SELECT recommendation_method, item_id,
        count(DISTINCT learner_id) AS clickers, count(*) AS clicks
    FROM member_events WHERE item_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
