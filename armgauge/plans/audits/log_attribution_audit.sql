SELECT received_day AS day,
    CASE WHEN learner_id IS NULL THEN 'no_learner_id'
         WHEN _id IS NULL THEN 'unknown_learner'
         WHEN selected <> 0 THEN 'ineligible'
         WHEN recommendation_method IS NULL THEN 'no_group'
         ELSE 'counted' END AS fate,
    count(*) AS events, count(DISTINCT learner_id) AS learner_ids
FROM log_events LEFT JOIN clean_learners ON _id = learner_id
GROUP BY ALL
