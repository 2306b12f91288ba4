WITH weeks AS (
    SELECT date_trunc('week', signup_day)::DATE AS signup_week,
        count(*) FILTER (arm = 'cf') AS n_cf, count(*) FILTER (arm = 'fixed') AS n_fixed,
        count(*) FILTER (arm = 'kb') AS n_kb, count(*) / 3 AS e
    FROM members JOIN arm_labels ON arm = lower(recommendation_method) GROUP BY ALL
)
SELECT signup_week, n_cf, n_fixed, n_kb,
    ((n_cf - e) ^ 2 + (n_fixed - e) ^ 2 + (n_kb - e) ^ 2) / e AS chi_square,
    exp(-chi_square / 2) AS p_value, p_value < 0.001 AS mismatch
FROM weeks
