SELECT coalesce(group_label, recommendation_method) AS group_label, count(*) AS group_size,
    coalesce(avg(retention), 0) AS retention, coalesce(avg(engagement), 0) AS engagement,
    avg(ctr) AS ctr, coalesce(avg(mastery_rate), 0) AS mastery_rate
FROM member_counts LEFT JOIN arm_labels ON arm = lower(recommendation_method)
GROUP BY 1
