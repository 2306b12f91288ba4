SELECT recommendation_method, metric, percentile, len(counts) AS n,
    counts[(percentile * len(counts) + 99) // 100] AS estimate
FROM (
    SELECT recommendation_method, metric, list(value ORDER BY value) AS counts
    FROM metric_values GROUP BY ALL
), (VALUES (25), (50), (75), (90), (99)) AS wanted (percentile)
