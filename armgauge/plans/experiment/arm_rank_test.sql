WITH pooled AS (
    SELECT arm.recommendation_method, metric, v.recommendation_method <> 'fixed' AS in_arm,
        count(*) OVER (PARTITION BY arm.recommendation_method, metric, value) AS ties,
        rank() OVER (PARTITION BY arm.recommendation_method, metric ORDER BY value) AS low_rank
    FROM report arm
    JOIN metric_values v ON v.recommendation_method IN (arm.recommendation_method, 'fixed')
),
sums AS (
    SELECT recommendation_method, metric,
        count(*) FILTER (in_arm) AS n, count(*) FILTER (NOT in_arm) AS control_n,
        sum(low_rank + (ties - 1) / 2) FILTER (in_arm) - n * (n + 1) / 2 AS u,
        n * control_n AS pairs, count(*) AS size, sum(ties * ties - 1) AS t,
        max(ties) < count(*) AS varies
    FROM pooled GROUP BY recommendation_method, metric
)
SELECT recommendation_method, metric, n, control_n, u, u / pairs AS superiority,
    CASE WHEN varies
         THEN (u - pairs / 2) / sqrt(pairs / 12 * (size + 1 - t / (size * (size - 1)))) END AS z
FROM sums WHERE pairs > 0
