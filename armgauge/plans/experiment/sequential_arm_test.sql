WITH first_weeks AS (
    SELECT arm, learner_id, signup_day + 7 AS day,
        count(DISTINCT received_day) FILTER (received_day BETWEEN signup_day AND signup_day + 6)
            AS active_days
    FROM members JOIN arm_labels ON arm = lower(recommendation_method)
    LEFT JOIN log_events USING (learner_id)
    WHERE signup_day + 7 <= (SELECT max(received_day) FROM log_events)
    GROUP BY 1, 2, 3
),
known AS (
    SELECT arm, d.day, count(*) AS n, avg(active_days) AS mean,
        var_samp(active_days) / count(*) AS variance, max(w.day) = d.day AS has_news
    FROM (SELECT DISTINCT day FROM first_weeks) d JOIN first_weeks w ON w.day <= d.day
    GROUP BY arm, d.day
),
looks AS (
    SELECT a.arm, day, a.n, c.n AS control_n, a.mean - c.mean AS difference,
        a.variance + c.variance AS v,
        sqrt(v * (v + 0.0625) / 0.0625 * ln((v + 0.0625) / v / 0.05 ^ 2)) AS radius
    FROM known a JOIN known c USING (day)
    WHERE c.arm = 'fixed' AND a.arm <> 'fixed' AND (a.has_news OR c.has_news) AND v > 0
)
SELECT arm, day, n, control_n, difference,
    difference - radius AS ci_low, difference + radius AS ci_high,
    bool_or(least(n, control_n) >= 30 AND abs(difference) > radius)
        OVER (PARTITION BY arm ORDER BY day) AS decided
FROM looks
