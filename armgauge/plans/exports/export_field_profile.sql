SELECT input_name, field,
    CASE WHEN type = 'NULL' THEN 'none'
         WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(type) END AS kind,
    count(*) AS records, count(DISTINCT file_path) AS files
FROM (
    SELECT input_name, file_path, entry.key AS field, entry.type
    FROM json_records, json_each(record) AS entry
    WHERE input_name IN ('learners', 'logs')
    QUALIFY row_number() OVER (PARTITION BY file_path, record_no, field ORDER BY entry.id DESC) = 1
)
GROUP BY ALL
