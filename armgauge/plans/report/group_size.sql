SELECT recommendation_method, count(*) AS group_size FROM members GROUP BY ALL
