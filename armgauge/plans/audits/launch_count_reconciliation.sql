SELECT *, reported - logged AS difference
FROM (
    SELECT _id, recommendation_method, launch_count AS reported,
        (SELECT count(*) FROM log_events WHERE is_launch AND learner_id = _id) AS logged
    FROM clean_learners
)
WHERE reported <> logged
