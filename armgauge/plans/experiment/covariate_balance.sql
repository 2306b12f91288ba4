WITH traits AS (
    SELECT arm, unnest(['platform', 'app_version', 'locale']) AS trait,
        unnest([device.platform, device.app_version, locale]) AS own_level
    FROM clean_learners JOIN arm_labels ON arm = lower(recommendation_method) WHERE selected = 0
),
shares AS (
    SELECT arm, trait, level, avg((own_level IS NOT DISTINCT FROM level)::INT) AS share
    FROM traits JOIN (SELECT DISTINCT trait, own_level AS level FROM traits) USING (trait)
    GROUP BY ALL
)
SELECT a.arm, a.trait, a.level, a.share, c.share AS control_share,
    (a.share - c.share) / nullif(sqrt((a.share * (1 - a.share) + c.share * (1 - c.share)) / 2), 0)
        AS standardized_difference,
    coalesce(abs(standardized_difference) > 0.1, a.share <> c.share) AS imbalanced
FROM shares a JOIN shares c ON a.trait = c.trait AND a.level IS NOT DISTINCT FROM c.level
WHERE c.arm = 'fixed' AND a.arm <> 'fixed'
