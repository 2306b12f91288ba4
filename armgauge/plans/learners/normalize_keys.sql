SELECT * REPLACE (update_id::VARCHAR AS update_id) FROM learner_updates
