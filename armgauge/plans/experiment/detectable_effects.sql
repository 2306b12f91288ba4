WITH bases AS (
    SELECT recommendation_method, metric, count(*) AS n, avg(value) AS mean, var_samp(value) AS v
    FROM metric_values GROUP BY ALL HAVING count(*) >= 2
)
SELECT a.recommendation_method, metric, a.n, c.n AS control_n,
    2.8016 * sqrt(a.v / a.n + c.v / c.n) AS detectable_difference,
    detectable_difference / nullif(c.mean, 0) AS detectable_lift,
    ceil((2.8016 / 0.05 / nullif(c.mean, 0)) ^ 2 * (a.v + c.v))::BIGINT AS members_needed
FROM bases a JOIN bases c USING (metric)
WHERE c.recommendation_method = 'fixed' AND a.recommendation_method <> 'fixed'
