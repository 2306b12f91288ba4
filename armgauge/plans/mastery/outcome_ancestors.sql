SELECT outcome_id, ancestor_id, min(distance) AS distance,
    ancestor_id IN (SELECT outcome_id FROM catalogue) AS in_catalogue
FROM ancestry GROUP BY outcome_id, ancestor_id
