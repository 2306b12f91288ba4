SELECT learner_id, activity_id, count(*) AS estimated_events
FROM learner_logs WHERE learner_id IS NOT NULL AND activity_id IS NOT NULL
GROUP BY learner_id, activity_id
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
