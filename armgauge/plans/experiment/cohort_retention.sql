WITH cohorts AS (
    SELECT *, date_trunc('week', signup_day)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY recommendation_method, date_trunc('week', signup_day))
            AS cohort_size
    FROM members
)
SELECT recommendation_method, cohort_week, ((event_day - cohort_week) // 7)::INT AS week_no,
    cohort_size, count(DISTINCT learner_id) AS launchers, launchers / cohort_size AS share
FROM cohorts JOIN log_events USING (learner_id)
WHERE is_launch AND event_day >= cohort_week
GROUP BY 1, 2, 3, 4
