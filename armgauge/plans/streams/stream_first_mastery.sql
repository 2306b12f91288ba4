SELECT learner_id, outcome_id, event_time AS mastered_at, activity_id
FROM attempts JOIN assessments USING (activity_id) WHERE score > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY learner_id, outcome_id ORDER BY event_time NULLS LAST, activity_id
)
