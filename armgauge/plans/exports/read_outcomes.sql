SELECT outcome_id, outcome, parent, promotes, assesses
FROM file_outcomes WHERE file_path = 'export/outcomes.csv'
