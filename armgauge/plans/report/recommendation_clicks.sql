SELECT recommendation_method, count(*) AS group_size, count(*) FILTER (clicks > 0) AS clickers,
    sum(clicks)::BIGINT AS ctr_clicks, avg(clicks) AS ctr
FROM member_counts GROUP BY ALL
