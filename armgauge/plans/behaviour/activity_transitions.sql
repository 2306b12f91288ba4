WITH steps AS (
    SELECT recommendation_method, activity_id AS to_activity,
        lag(activity_id) OVER (PARTITION BY learner_id ORDER BY event_time, log_id, activity_id)
            AS from_activity
    FROM (
        SELECT DISTINCT recommendation_method, log_id, learner_id, activity_id, value, event_time
        FROM member_events WHERE activity_id IS NOT NULL AND event_time IS NOT NULL
    )
)
SELECT recommendation_method, from_activity, to_activity, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY recommendation_method, from_activity) AS share
FROM steps WHERE from_activity IS NOT NULL
GROUP BY recommendation_method, from_activity, to_activity
