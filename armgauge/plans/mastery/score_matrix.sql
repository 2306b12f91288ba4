SELECT learner_id, list(coalesce(best_score, 0) ORDER BY activity_id) AS scores
FROM (FROM (SELECT DISTINCT learner_id FROM best), (SELECT DISTINCT activity_id FROM best))
LEFT JOIN best USING (learner_id, activity_id)
GROUP BY learner_id
