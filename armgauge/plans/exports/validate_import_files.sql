WITH clashing AS (
    SELECT file_path FROM file_learners WHERE _id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY folder, _id) > 1
)
SELECT file_path, input_name,
    if(file_path IN (FROM clashing), 'duplicate_id', status) AS status,
    CASE WHEN f.status = 'ok' THEN
        coalesce(len(elements), (SELECT count(*) FROM file_outcomes WHERE file_path = f.file_path))
    END AS records
FROM vetted_files f
