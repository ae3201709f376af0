WITH compared AS (
    SELECT 'both' AS side, * FROM (FROM silver INTERSECT FROM corrections)
    UNION ALL SELECT 'place', * FROM (FROM silver EXCEPT FROM corrections)
    UNION ALL SELECT 'id', * FROM (FROM corrections EXCEPT FROM silver)
)
SELECT year(discovery_date)::INTEGER AS discovery_year, count(*) FILTER (side = 'both') AS in_both,
    count(*) FILTER (side = 'place') AS only_place_mart, count(*) FILTER (side = 'id') AS only_id_mart
FROM compared
GROUP BY 1
