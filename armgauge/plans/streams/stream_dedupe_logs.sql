SELECT DISTINCT log_id, learner_id, activity_id, value, event_time FROM learner_logs
