WITH first_tries AS (
    SELECT DISTINCT ON (learner_id, outcome_id) learner_id, outcome_id, event_time, score
    FROM member_events JOIN assessments USING (activity_id)
    WHERE score IS NOT NULL AND event_time IS NOT NULL
    ORDER BY learner_id, outcome_id, event_time, score DESC
),
judged AS (
    SELECT outcome_id, score, EXISTS (
        FROM log_events JOIN promotions USING (activity_id)
        WHERE learner_id = t.learner_id AND outcome_id = t.outcome_id AND event_time < t.event_time
    ) AS prepared
    FROM first_tries t
)
SELECT outcome_id, prepared, count(*) AS members, count(*) FILTER (score > 0) AS passed,
    avg((score > 0)::INT) AS pass_share
FROM judged GROUP BY ALL
