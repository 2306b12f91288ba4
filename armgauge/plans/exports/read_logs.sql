SELECT file_path, TRY_CAST(record ->> 'log_id' AS BIGINT) AS log_id, learner_id, activity_id,
    TRY_CAST(record ->> 'event_time' AS TIMESTAMPTZ) AS event_time,
    kind AS value_kind,
    CASE WHEN kind = 'number' THEN number END AS value_number,
    CASE WHEN kind = 'string' THEN content END AS value_text
FROM sourced_events
WHERE source = 'export' AND 'logs' IN (FROM readable_inputs)
