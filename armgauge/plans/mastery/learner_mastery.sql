SELECT learner_id, count(outcome_id) AS mastery_score
FROM (SELECT DISTINCT learner_id FROM attempts) LEFT JOIN masteries USING (learner_id)
GROUP BY ALL
