SELECT activity_id, kind, count(*) AS events, count(score) AS valid_scores,
    count(*) FILTER (score > 0) AS positive_scores, max(coalesce(length(value), 0))::INT AS longest
FROM log_events GROUP BY ALL
