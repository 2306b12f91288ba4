WITH cutoffs AS (
    SELECT point::INT AS point, first_day + ceil(point * days / 5)::INT AS cutoff
    FROM (
        SELECT min(received_day) AS first_day, max(received_day) - min(received_day) + 1 AS days
        FROM log_events
    ), generate_series(1, 5) AS points (point)
    WHERE first_day IS NOT NULL
),
so_far AS (SELECT * FROM cutoffs JOIN member_events ON received_day < cutoff),
counts AS (
    SELECT point, recommendation_method,
        count(*) FILTER (is_launch) / nullif(count(DISTINCT learner_id) FILTER (is_launch), 0)
            AS retention,
        count(*) / count(DISTINCT learner_id) AS engagement,
        count(*) FILTER (is_click) AS clicks,
        count(DISTINCT learner_id) FILTER (score IS NOT NULL AND activity_id IS NOT NULL) AS scored
    FROM so_far GROUP BY ALL
),
gains AS (
    SELECT point, recommendation_method, count(DISTINCT (learner_id, outcome_id)) AS mastered
    FROM so_far JOIN assessments USING (activity_id) WHERE score > 0 GROUP BY ALL
)
SELECT recommendation_method, point, cutoff,
    coalesce(retention, 0) AS retention, coalesce(engagement, 0) AS engagement,
    coalesce(clicks, 0) / group_size AS ctr, coalesce(mastered / scored, 0) AS mastery_rate
FROM (SELECT point, cutoff, recommendation_method, group_size FROM cutoffs, report)
LEFT JOIN counts USING (point, recommendation_method)
LEFT JOIN gains USING (point, recommendation_method)
