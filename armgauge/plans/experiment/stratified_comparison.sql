WITH cells AS (
    SELECT recommendation_method, metric, date_trunc('week', signup_day) AS week,
        count(*) AS size, avg(value) AS mean, var_samp(value) / count(*) AS variance
    FROM (FROM member_counts JOIN members USING (learner_id, recommendation_method))
    UNPIVOT (value FOR metric IN (retention, engagement, ctr, mastery_rate))
    GROUP BY ALL HAVING count(*) >= 2
),
paired AS (
    SELECT a.recommendation_method, a.metric, a.size, c.size AS control_size,
        a.size * c.size / (a.size + c.size) AS weight,
        a.mean - c.mean AS gap, a.variance + c.variance AS variance
    FROM cells a JOIN cells c ON a.metric = c.metric AND a.week IS NOT DISTINCT FROM c.week
    WHERE c.recommendation_method = 'fixed' AND a.recommendation_method <> 'fixed'
)
SELECT recommendation_method, metric, count(*) AS strata,
    sum(size)::BIGINT AS n, sum(control_size)::BIGINT AS control_n,
    sum(weight * gap) / sum(weight) AS difference,
    sqrt(sum(weight * weight * variance)) / sum(weight) AS std_error
FROM paired GROUP BY ALL
