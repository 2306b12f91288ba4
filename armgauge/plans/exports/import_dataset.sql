SELECT input_name AS table_name,
    CASE WHEN input_name = 'outcomes'
         THEN (SELECT count(*) FROM sourced_catalogue WHERE source = 'export')
         ELSE sum(len(elements))::BIGINT END AS row_count
FROM vetted_files
WHERE folder = 'export' AND input_name IS NOT NULL AND (FROM import_verdict)
GROUP BY input_name
