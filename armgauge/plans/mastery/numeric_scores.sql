SELECT log_id, learner_id, activity_id, score FROM log_events WHERE score IS NOT NULL
