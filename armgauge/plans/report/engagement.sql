SELECT recommendation_method, count(DISTINCT learner_id) AS active_members, count(*) AS events,
    count(*) / active_members AS engagement
FROM member_events GROUP BY recommendation_method
