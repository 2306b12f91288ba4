WITH active AS (SELECT recommendation_method, events FROM member_counts WHERE events > 0),
ceiling AS (SELECT list(events ORDER BY events)[(99 * count(*) + 99) // 100] AS cap FROM active)
SELECT recommendation_method, count(*) AS active_members, cap,
    count(*) FILTER (events > cap) AS capped_members,
    avg(events) AS engagement, avg(least(events, cap)) AS capped_engagement
FROM active, ceiling GROUP BY ALL
