SELECT outcome_id, 'missing_id' AS issue, '' AS detail FROM catalogue WHERE outcome_id = ''
UNION
SELECT outcome_id, 'repeated_id', '' FROM catalogue
WHERE outcome_id <> '' GROUP BY outcome_id HAVING count(*) > 1
UNION
SELECT outcome_id, 'unassessed', '' FROM catalogue
WHERE outcome_id NOT IN (SELECT outcome_id FROM assessments)
UNION
SELECT outcome_id, 'unknown_parent', parent FROM parents
WHERE parent NOT IN (SELECT outcome_id FROM catalogue)
UNION
SELECT outcome_id, 'unlisted_activity', activity_id FROM (FROM assessments UNION FROM promotions)
WHERE activity_id NOT IN (FROM listed)
UNION
SELECT outcome_id, 'never_scored', activity_id FROM assessments
WHERE activity_id NOT IN (SELECT activity_id FROM attempts)
