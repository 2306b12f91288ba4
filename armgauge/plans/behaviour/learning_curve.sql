WITH numbered AS (
    SELECT recommendation_method, score,
        row_number() OVER (
            PARTITION BY learner_id, activity_id ORDER BY event_time, log_id, score
        ) AS n
    FROM (
        SELECT DISTINCT recommendation_method,
            log_id, learner_id, activity_id, value, event_time, score
        FROM member_events JOIN assessments USING (activity_id)
        WHERE score IS NOT NULL AND event_time IS NOT NULL
    )
)
SELECT recommendation_method, least(n, 5)::INT AS attempt_no, count(*) AS attempts,
    count(*) FILTER (score > 0) AS passes, avg((score > 0)::INT) AS pass_share
FROM numbered GROUP BY ALL
