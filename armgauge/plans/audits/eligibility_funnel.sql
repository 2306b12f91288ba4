SELECT recommendation_method, count(*) AS learners, count(id) AS eligible,
    count(*) FILTER (id IN (SELECT learner_id FROM log_events)) AS active,
    count(*) FILTER (id IN (SELECT learner_id FROM log_events WHERE is_launch)) AS launched,
    count(*) FILTER (id IN (SELECT learner_id FROM log_events WHERE is_click)) AS clicked,
    count(*) FILTER (id IN (SELECT learner_id FROM attempts)) AS scored,
    count(*) FILTER (id IN (SELECT learner_id FROM masteries)) AS mastering
FROM (SELECT recommendation_method, CASE WHEN selected = 0 THEN _id END AS id FROM clean_learners)
GROUP BY recommendation_method
