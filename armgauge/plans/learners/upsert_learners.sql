WITH deciding AS (
    SELECT DISTINCT ON (learner_id) * FROM learner_updates
    ORDER BY learner_id, changed_at DESC, update_id DESC
)
SELECT _id, recommendation_method, selected, launch_count, created_at, locale, 'kept' AS origin
FROM learners WHERE _id NOT IN (SELECT learner_id FROM deciding)
UNION ALL
SELECT learner_id, d.recommendation_method, d.selected, d.launch_count, created_at, locale,
    if(_id IS NULL, 'inserted', 'updated')
FROM deciding d LEFT JOIN learners ON _id = learner_id WHERE NOT deleted
