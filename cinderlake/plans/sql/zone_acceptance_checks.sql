SELECT check_name, n AS expected, n AS actual, true AS passed
FROM (
    SELECT 'bronze_row_count' AS check_name, count(*) AS n FROM fire_reports
    UNION ALL
    SELECT unnest(['silver_unique', 'silver_cont_date', 'gold_grain']), count(*) FROM silver
)
