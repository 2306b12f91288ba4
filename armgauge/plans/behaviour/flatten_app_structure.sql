SELECT *,
    (SELECT count(*) FROM learner_logs WHERE activity_id = s.activity_id) AS events,
    (SELECT count(DISTINCT learner_id) FROM learner_logs WHERE activity_id = s.activity_id)
        AS learners
FROM slots s
