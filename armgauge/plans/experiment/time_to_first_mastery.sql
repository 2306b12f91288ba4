WITH followed AS (
    SELECT recommendation_method, signup_day,
        (
            SELECT min(received_day) FROM attempts JOIN assessments USING (activity_id)
            WHERE score > 0 AND learner_id = m.learner_id
        ) AS mastered_day,
        (SELECT max(received_day) FROM log_events) AS last_day
    FROM members m WHERE signup_day IS NOT NULL
),
endings AS (
    SELECT recommendation_method,
        greatest(coalesce(mastered_day, last_day) - signup_day, 0)::INT AS day_no,
        count(mastered_day) AS mastered, count(*) - count(mastered_day) AS censored
    FROM followed WHERE last_day IS NOT NULL GROUP BY ALL
),
risks AS (
    SELECT *, (sum(mastered + censored)
        OVER (PARTITION BY recommendation_method ORDER BY day_no DESC))::BIGINT AS at_risk
    FROM endings
)
SELECT recommendation_method, day_no, at_risk, mastered, censored,
    product(1 - mastered / at_risk) OVER (PARTITION BY recommendation_method ORDER BY day_no)
        AS unmastered_share
FROM risks
