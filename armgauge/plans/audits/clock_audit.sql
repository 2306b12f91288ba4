SELECT device.platform, device.app_version, count(DISTINCT _id) AS learners,
    count(DISTINCT _id) FILTER (
        (event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at) IS NOT TRUE
    ) AS affected_learners,
    count(*) AS events,
    count(*) FILTER (event_time IS NULL) AS undated,
    count(*) FILTER (event_time > received_at) AS future,
    count(*) FILTER (event_time < received_at - INTERVAL 24 HOUR) AS late
FROM learner_logs JOIN learners ON _id = learner_id
GROUP BY ALL
