WITH once AS (
    SELECT recommendation_method, log_id, learner_id, activity_id, value, event_time,
        is_launch, is_click, count(*) - 1 AS resends
    FROM member_events GROUP BY ALL
)
SELECT recommendation_method, group_size,
    count(*) FILTER (is_launch) / greatest(count(DISTINCT learner_id) FILTER (is_launch), 1)
        AS retention,
    count(learner_id) / greatest(count(DISTINCT learner_id), 1) AS engagement,
    count(*) FILTER (is_click) / group_size AS ctr,
    mastery_rate, coalesce(sum(resends), 0)::BIGINT AS resends
FROM report LEFT JOIN once USING (recommendation_method)
GROUP BY recommendation_method, group_size, mastery_rate
