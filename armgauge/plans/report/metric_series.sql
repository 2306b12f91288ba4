SELECT group_label, position, metric,
    unnest(generate_series(1, if(metric IN ('group_size', 'mastery_rate'), 1, 5)))::INT AS point,
    value
FROM (
    SELECT group_label, position, group_size::DOUBLE AS group_size, retention, engagement,
        mastery_rate, mastery_rate AS mastery_trajectory
    FROM chart_rows JOIN arm_labels USING (group_label)
)
UNPIVOT (value FOR metric IN (group_size, retention, engagement, mastery_rate, mastery_trajectory))
