SELECT file_path, record ->> 'unit_id' AS unit_id, record ->> 'title' AS title,
    TRY_CAST(record ->> 'unit_order' AS INT) AS unit_order,
    from_json(
        record -> 'topics',
        '[{"topic_id": "VARCHAR", "title": "VARCHAR",
           "activities": [{"activity_id": "VARCHAR", "kind": "VARCHAR", "minutes": "INT"}]}]'
    ) AS topics
FROM json_records
WHERE folder = 'export' AND input_name = 'app_structure' AND input_name IN (FROM readable_inputs)
