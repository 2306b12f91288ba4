SELECT recommendation_method, breakdown,
    CASE WHEN breakdown IN ('platform', 'both') THEN platform END AS platform,
    CASE WHEN breakdown IN ('locale', 'both') THEN locale END AS locale,
    count(*) AS group_size,
    coalesce(avg(retention), 0) AS retention, coalesce(avg(engagement), 0) AS engagement,
    avg(ctr) AS ctr, coalesce(avg(mastery_rate), 0) AS mastery_rate
FROM (SELECT *, unnest(['all', 'platform', 'locale', 'both']) AS breakdown FROM member_counts)
GROUP BY 1, 2, 3, 4
