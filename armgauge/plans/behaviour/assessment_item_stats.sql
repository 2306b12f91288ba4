WITH results AS (
    SELECT *, (best_score > 0)::INT AS passed FROM best
    WHERE activity_id IN (SELECT activity_id FROM assessments)
),
compared AS (
    SELECT *, (
        SELECT sum(passed)::DOUBLE / count(*) FROM results
        WHERE learner_id = r.learner_id AND activity_id <> r.activity_id
    ) AS rest
    FROM results r
)
SELECT activity_id, count(*) AS learners, avg(passed) AS pass_share, avg(best_score) AS mean_best,
    CASE WHEN count(DISTINCT rest) > 1 AND count(DISTINCT passed) FILTER (rest IS NOT NULL) > 1
         THEN round(corr(passed, rest), 6) END AS discrimination
FROM compared GROUP BY activity_id
