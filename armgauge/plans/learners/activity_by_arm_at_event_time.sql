SELECT recommendation_method AS assigned_arm, arm AS arm_at_event,
    count(DISTINCT learner_id) AS learners, count(*) AS events,
    count(*) FILTER (is_launch) AS launches, count(*) FILTER (is_click) AS clicks
FROM log_events JOIN arm_periods USING (learner_id) LEFT JOIN members USING (learner_id)
WHERE event_time >= coalesce(valid_from, '-infinity')
    AND event_time < coalesce(valid_to, 'infinity')
GROUP BY ALL
