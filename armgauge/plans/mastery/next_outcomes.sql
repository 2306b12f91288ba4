WITH popularity AS (
    SELECT outcome_id, count(learner_id) AS masters
    FROM (SELECT DISTINCT outcome_id FROM assessments)
    LEFT JOIN (FROM masteries JOIN members USING (learner_id)) USING (outcome_id)
    GROUP BY ALL
),
blocked AS (
    SELECT learner_id, outcome_id FROM masteries
    UNION
    SELECT learner_id, outcome_id FROM members m, parents p
    WHERE parent <> outcome_id AND parent IN (SELECT outcome_id FROM popularity)
        AND NOT EXISTS (FROM masteries WHERE learner_id = m.learner_id AND outcome_id = p.parent)
)
SELECT learner_id,
    (row_number() OVER (PARTITION BY learner_id ORDER BY masters DESC, outcome_id))::INT AS place,
    outcome_id, masters
FROM (FROM members, popularity) ANTI JOIN blocked USING (learner_id, outcome_id)
QUALIFY place <= 3
