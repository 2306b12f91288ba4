SELECT recommendation_method, count(shown) AS impressions, count(click) AS clicks,
    coalesce(count(click) / nullif(count(shown), 0), 0) AS true_ctr,
    count(DISTINCT credited) AS clicked_impressions,
    coalesce(count(DISTINCT credited) / nullif(count(shown), 0), 0) AS clicked_share
FROM members LEFT JOIN (
    SELECT learner_id, impression_id AS shown FROM impressions
    UNION ALL BY NAME SELECT learner_id, 1 AS click FROM log_events WHERE is_click
    UNION ALL BY NAME SELECT learner_id, impression_id AS credited FROM credited_clicks
) USING (learner_id)
GROUP BY recommendation_method
