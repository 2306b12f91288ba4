SELECT _id, recommendation_method, selected, launch_count, file_path
FROM sourced_learners WHERE source IN ('export', 'inbox')
QUALIFY _id IS NULL OR 1 = row_number() OVER (
    PARTITION BY _id
    ORDER BY source = 'inbox' DESC, delivered_at DESC, file_path DESC, record_no DESC
)
