SELECT learner_id, recommendation_method, count(*) AS events,
    count(*) FILTER (is_launch) AS launches, count(*) FILTER (is_click) AS clicks
FROM log_events LEFT JOIN members USING (learner_id)
WHERE learner_id IS NOT NULL GROUP BY ALL
