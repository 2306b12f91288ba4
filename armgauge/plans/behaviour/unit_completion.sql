WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY unit_id) AS activities
    FROM (SELECT DISTINCT unit_id, activity_id FROM slots)
    WHERE unit_id IS NOT NULL AND activity_id IS NOT NULL
)
SELECT recommendation_method, unit_id, activities, count(*) AS started,
    count(*) FILTER (used = activities) AS completed, avg(used / activities) AS mean_progress
FROM (
    SELECT recommendation_method, learner_id, unit_id, activities,
        count(DISTINCT activity_id) AS used
    FROM member_events JOIN contents USING (activity_id) GROUP BY ALL
)
GROUP BY ALL
