WITH bases AS (
    SELECT recommendation_method, metric, count(*) AS n, avg(value) AS mean, var_samp(value) AS v
    FROM metric_values GROUP BY ALL HAVING count(*) >= 2
)
SELECT a.recommendation_method, metric, a.n, c.n AS control_n, a.mean - c.mean AS difference,
    difference / nullif(c.mean, 0) AS lift, sqrt(a.v / a.n + c.v / c.n) AS std_error,
    difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high
FROM bases a JOIN bases c USING (metric)
WHERE c.recommendation_method = 'fixed' AND a.recommendation_method <> 'fixed'
