SELECT file_path, _id, recommendation_method, selected, launch_count,
    TRY_CAST(record ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
    record ->> 'locale' AS locale,
    from_json(record -> 'device', '{"platform": "VARCHAR", "app_version": "VARCHAR"}') AS device,
    record ->> 'goal' AS goal
FROM sourced_learners
WHERE source = 'export' AND 'learners' IN (FROM readable_inputs)
