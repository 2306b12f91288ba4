SELECT *, (SELECT count(*) FROM masteries WHERE outcome_id = c.outcome_id) AS masters
FROM catalogue c
