WITH judged AS (
    SELECT recommendation_method, (
        SELECT max(coalesce(score, 0)) FROM log_events
        WHERE learner_id = c.learner_id AND activity_id = c.item_id
            AND event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE
    ) AS best_use
    FROM member_events c WHERE item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT recommendation_method, count(*) AS clicks, count(best_use) AS followed,
    count(*) FILTER (best_use > 0) AS passed, count(best_use) / count(*) AS follow_rate
FROM judged GROUP BY ALL
