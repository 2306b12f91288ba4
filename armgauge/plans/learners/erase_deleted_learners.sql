SELECT table_name,
    count(stored) FILTER (erased) AS erased_rows,
    count(DISTINCT learner_id) FILTER (erased) AS erased_ids,
    count(stored) FILTER (erased IS NOT TRUE) AS kept_rows,
    count(DISTINCT learner_id) FILTER (erased IS NOT TRUE) AS kept_ids
FROM (SELECT unnest(['learners', 'learner_logs', 'recommendation_impressions']) AS table_name)
LEFT JOIN (
    SELECT 'learners' AS table_name, _id AS learner_id, 1 AS stored FROM learners
    UNION ALL SELECT 'learner_logs', learner_id, 1 FROM learner_logs
    UNION ALL SELECT 'recommendation_impressions', learner_id, 1 FROM recommendation_impressions
) USING (table_name)
LEFT JOIN (
    SELECT learner_id, last(deleted ORDER BY changed_at, update_id) AS erased
    FROM learner_updates GROUP BY learner_id
) USING (learner_id)
GROUP BY table_name
