WITH pairs AS (
    SELECT learner_id, outcome_id,
        bool_or(source = 'stored') AS in_old, bool_or(source = 'export') AS in_new
    FROM attempts JOIN sourced_assessments USING (activity_id) WHERE score > 0 GROUP BY ALL
)
SELECT recommendation_method, count(DISTINCT learner_id) AS scored_members,
    count(DISTINCT learner_id) FILTER (in_old <> in_new) AS members_changed,
    count(*) FILTER (NOT in_old) AS gained, count(*) FILTER (NOT in_new) AS lost,
    count(*) FILTER (in_old) / scored_members AS old_rate,
    count(*) FILTER (in_new) / scored_members AS new_rate
FROM member_counts LEFT JOIN pairs USING (learner_id)
WHERE scored GROUP BY recommendation_method
