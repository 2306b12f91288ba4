SELECT recommendation_method, count(*) AS group_size,
    count(*) FILTER (clicks > 0) AS clickers, sum(clicks)::BIGINT AS ctr_clicks, avg(ctr) AS ctr,
    count(retention) AS launchers, sum(launches)::BIGINT AS launches,
    coalesce(avg(retention), 0) AS retention,
    count(engagement) AS active_members, sum(events)::BIGINT AS events,
    coalesce(avg(engagement), 0) AS engagement,
    count(mastery_rate) AS scored_members, sum(mastered)::BIGINT AS mastered,
    coalesce(avg(mastery_rate), 0) AS mastery_rate
FROM member_counts GROUP BY ALL
