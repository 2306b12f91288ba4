SELECT recommendation_method, timezone('UTC', started_at)::DATE AS day,
    count(*) AS sessions, sum(events)::BIGINT AS events,
    avg(duration) AS mean_seconds, max(duration) AS longest_seconds
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration FROM study_sessions)
JOIN members USING (learner_id)
GROUP BY ALL
