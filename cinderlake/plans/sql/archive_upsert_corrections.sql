WITH stored AS (
    SELECT discovery_date, cont_date, latitude, longitude, fod_id FROM fire_archive
    QUALIFY row_number() OVER (PARTITION BY fod_id
        ORDER BY cont_date DESC, discovery_date DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
)
SELECT fod_id, discovery_date, cont_date, latitude, longitude, outcome
FROM (
    SELECT *, if(fod_id IN (SELECT fod_id FROM stored), 'updated', 'inserted') AS outcome
    FROM (FROM corrections EXCEPT FROM stored)
    UNION ALL SELECT *, 'unchanged' FROM (FROM corrections INTERSECT FROM stored)
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN corrections USING (fod_id)
)
