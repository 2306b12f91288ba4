SELECT recommendation_method, event_day AS day, count(DISTINCT learner_id) AS active_members,
    count(DISTINCT learner_id) FILTER (event_day = first_day) AS new_members, count(*) AS events,
    count(*) FILTER (is_launch) AS launches, count(*) FILTER (is_click) AS clicks
FROM (SELECT *, min(event_day) OVER (PARTITION BY learner_id) AS first_day FROM member_events)
WHERE event_day IS NOT NULL GROUP BY ALL
