WITH outcomes AS (
    SELECT source_system, 'coordinates' AS rule_name, lat IS NOT NULL AND lon IS NOT NULL AS applies,
        abs(lat) > 90 OR abs(lon) > 180 AS broken
    FROM lines
    UNION ALL
    SELECT source_system, 'julian_date', julian_start IS NOT NULL AND start_date IS NOT NULL,
        floor(julian_start - 2440587.5) <> start_date - DATE '1970-01-01'
    FROM lines
    UNION ALL
    SELECT source_system, 'day_order', start_no IS NOT NULL AND end_no IS NOT NULL, end_no < start_no FROM lines
    UNION ALL
    SELECT source_system, 'size_class', known_size IS NOT NULL, fire_size_class IS DISTINCT FROM
        CASE WHEN known_size <= 0.25 THEN 'A' WHEN known_size < 10 THEN 'B' WHEN known_size < 100 THEN 'C'
             WHEN known_size < 300 THEN 'D' WHEN known_size < 1000 THEN 'E' WHEN known_size < 5000 THEN 'F'
             ELSE 'G' END
    FROM lines
)
SELECT source_system, rule_name,
    count(*) FILTER (applies) AS checked, count(*) FILTER (applies AND broken) AS violations
FROM outcomes
GROUP BY ALL
