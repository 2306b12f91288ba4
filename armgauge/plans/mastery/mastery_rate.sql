SELECT recommendation_method, count(*) AS scored_members, sum(mastered)::BIGINT AS mastered,
    avg(mastered) AS mastery_rate
FROM member_counts WHERE scored GROUP BY ALL
