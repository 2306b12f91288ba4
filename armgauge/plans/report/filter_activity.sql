SELECT * FROM learner_logs WHERE activity_id = 'launch'
