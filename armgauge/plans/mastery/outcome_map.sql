SELECT outcome_id, list(activity_id ORDER BY activity_id) AS activities
FROM list_entries WHERE source = 'stored' AND list = 'assesses' GROUP BY outcome_id
