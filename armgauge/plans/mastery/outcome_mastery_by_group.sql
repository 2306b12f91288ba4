SELECT recommendation_method, outcome_id,
    count(DISTINCT learner_id) FILTER (score >= 0) AS attempted,
    count(DISTINCT learner_id) FILTER (score > 0) AS mastered,
    mastered / nullif(attempted, 0) AS share
FROM (SELECT recommendation_method, outcome_id, activity_id FROM report, assessments)
LEFT JOIN member_events USING (recommendation_method, activity_id)
GROUP BY recommendation_method, outcome_id
