WITH branches AS (
    SELECT *, count(*) OVER (PARTITION BY branch) AS branch_outcomes
    FROM (
        SELECT ancestor_id AS branch, outcome_id FROM ancestry
        UNION SELECT outcome_id, outcome_id FROM catalogue
    )
    WHERE branch IN (SELECT outcome_id FROM catalogue)
        AND outcome_id IN (SELECT outcome_id FROM assessments)
),
progress AS (
    SELECT recommendation_method, m.learner_id, branch, branch_outcomes,
        count(won.outcome_id) AS done
    FROM members m CROSS JOIN branches b
    LEFT JOIN masteries won ON won.learner_id = m.learner_id AND won.outcome_id = b.outcome_id
    GROUP BY ALL
)
SELECT recommendation_method, branch AS outcome_id, branch_outcomes, sum(done)::BIGINT AS mastered,
    count(*) FILTER (done > 0) AS members_any,
    count(*) FILTER (done = branch_outcomes) AS members_all,
    avg(done / branch_outcomes) AS coverage
FROM progress GROUP BY ALL
