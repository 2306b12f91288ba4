SELECT page_id, host, path, chosen.rule, coalesce(chosen.verdict, 'allow') AS verdict
FROM (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
LATERAL (
    SELECT max_by({'rule': domain || prefix, 'verdict': decision}, len(domain || prefix)) AS chosen
    FROM (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
            ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    ) rules(domain, prefix, decision)
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
)
