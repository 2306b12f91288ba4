WITH months AS (
    SELECT DISTINCT date_trunc('month', received_day)::DATE AS load_month FROM log_events
),
so_far AS (
    SELECT * FROM months JOIN member_events ON date_trunc('month', received_day) <= load_month
),
counts AS (
    SELECT load_month, recommendation_method,
        count(*) FILTER (is_launch) / nullif(count(DISTINCT learner_id) FILTER (is_launch), 0)
            AS retention,
        count(*) / count(DISTINCT learner_id) AS engagement,
        count(*) FILTER (is_click) AS clicks,
        count(DISTINCT learner_id) FILTER (score IS NOT NULL AND activity_id IS NOT NULL) AS scored
    FROM so_far GROUP BY ALL
),
gains AS (
    SELECT load_month, recommendation_method, count(DISTINCT (learner_id, outcome_id)) AS mastered
    FROM so_far JOIN assessments USING (activity_id) WHERE score > 0 GROUP BY ALL
)
SELECT load_month, recommendation_method, group_size,
    coalesce(retention, 0) AS retention, coalesce(engagement, 0) AS engagement,
    coalesce(clicks, 0) / group_size AS ctr, coalesce(mastered / scored, 0) AS mastery_rate
FROM (SELECT load_month, recommendation_method, group_size FROM months, report)
LEFT JOIN counts USING (load_month, recommendation_method)
LEFT JOIN gains USING (load_month, recommendation_method)
