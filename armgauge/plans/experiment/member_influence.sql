WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY recommendation_method, metric ORDER BY value DESC, learner_id DESC
    ) AS place
    FROM member_counts UNPIVOT (value FOR metric IN (retention, engagement, ctr, mastery_rate))
)
SELECT recommendation_method, metric, count(*) AS n, avg(value) AS mean,
    arg_min(learner_id, place) AS top_learner_id, max(value) / nullif(sum(value), 0) AS top_share,
    avg(value) FILTER (place > 1) AS mean_without_top
FROM ranked GROUP BY ALL
