WITH merged AS (
    SELECT _id AS learner_id, recommendation_method, selected
    FROM sourced_learners WHERE source IN ('export', 'inbox')
    QUALIFY _id IS NULL OR 1 = row_number() OVER (
        PARTITION BY _id
        ORDER BY source = 'inbox' DESC, delivered_at DESC, file_path DESC, record_no DESC
    )
),
delivered AS (FROM sourced_events WHERE source IN ('export', 'inbox'))
SELECT recommendation_method, count(*) AS group_size,
    coalesce(avg(nullif(launches, 0)), 0) AS retention,
    coalesce(avg(imported + uploaded), 0) AS engagement,
    avg(coalesce(clicks, 0)) AS ctr,
    coalesce(avg(coalesce(mastered, 0)) FILTER (scored), 0) AS mastery_rate,
    coalesce(sum(imported), 0)::BIGINT AS imported_events,
    coalesce(sum(uploaded), 0)::BIGINT AS uploaded_events
FROM merged
LEFT JOIN (
    SELECT learner_id,
        count(*) FILTER (source = 'export') AS imported,
        count(*) FILTER (source = 'inbox') AS uploaded,
        count(*) FILTER (activity_id = 'launch') AS launches,
        count(*) FILTER (activity_id = 'recommended_item_selected') AS clicks,
        bool_or(score IS NOT NULL AND activity_id IS NOT NULL) AS scored
    FROM delivered GROUP BY ALL
) USING (learner_id)
LEFT JOIN (
    SELECT learner_id, count(DISTINCT outcome_id) AS mastered
    FROM delivered JOIN sourced_assessments a USING (activity_id)
    WHERE score > 0 AND a.source = 'export' GROUP BY ALL
) USING (learner_id)
WHERE selected = 0 AND recommendation_method IS NOT NULL AND (FROM import_verdict)
GROUP BY recommendation_method
