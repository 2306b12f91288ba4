SELECT recommendation_method, count(DISTINCT learner_id) AS launchers, count(*) AS launches,
    launches / launchers AS retention
FROM member_events WHERE is_launch GROUP BY recommendation_method
