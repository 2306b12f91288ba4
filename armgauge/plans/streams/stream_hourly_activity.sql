SELECT recommendation_method,
    timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
    count(*) AS events, count(*) FILTER (is_launch) AS launches,
    count(*) FILTER (is_click) AS clicks, count(DISTINCT learner_id) AS active_members
FROM member_events
WHERE event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at
GROUP BY ALL
