SELECT outcome_id, activity_id,
    (SELECT count(*) FROM attempts WHERE activity_id = e.activity_id) AS attempts,
    (SELECT count(*) FROM attempts WHERE activity_id = e.activity_id AND score > 0) AS passes
FROM list_entries e WHERE source = 'stored' AND list = 'assesses'
