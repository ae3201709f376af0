WITH firsts AS (
    SELECT source_system, (extraction_date - start_date)::INTEGER AS days FROM lines WHERE fod_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fod_id ORDER BY extraction_date, line_id) = 1
)
SELECT source_system, count(*) AS fires,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days,
    max(days) AS max_days, count(*) FILTER (days > 365) AS over_a_year
FROM firsts WHERE days IS NOT NULL
GROUP BY 1
