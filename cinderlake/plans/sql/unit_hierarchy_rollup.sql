WITH RECURSIVE covers(unit_id, covered) AS (
    SELECT unit_id, unit_id FROM reporting_units
    UNION
    SELECT c.unit_id, u.unit_id FROM covers c JOIN reporting_units u ON u.parent_unit_id = covered
)
SELECT unit_id, count(DISTINCT covered) AS covered_units, count(fod_id) FILTER (covered = unit_id) AS own_fires,
    count(fod_id) AS total_fires, coalesce(sum(known_size), 0) AS total_acres
FROM covers LEFT JOIN fires ON unit_code = covered
GROUP BY 1
