SELECT file_path, if(status = 'ok', 'loaded', 'quarantined') AS status,
    count(record) AS stored_rows, count(DISTINCT learner_id) AS learner_ids,
    count(score) AS valid_scores
FROM vetted_files LEFT JOIN sourced_events USING (file_path)
WHERE input_name = 'logs' GROUP BY 1, 2
