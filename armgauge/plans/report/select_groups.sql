SELECT chart_rows.*, position FROM chart_rows JOIN arm_labels USING (group_label)
