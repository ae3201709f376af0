WITH remaining AS (
    SELECT * EXCLUDE (extraction_date, line_id) FROM cleansed
    WHERE extraction_date != (
        SELECT extraction_date FROM fire_reports GROUP BY 1 ORDER BY count(*) DESC, extraction_date LIMIT 1)
    QUALIFY row_number() OVER (
        PARTITION BY discovery_date, cont_date, latitude, longitude ORDER BY extraction_date, fod_id) = 1
), changes AS (
    SELECT 'removed' AS outcome, * FROM (FROM silver EXCEPT FROM remaining)
    UNION ALL SELECT 'added', * FROM (FROM remaining EXCEPT FROM silver)
)
SELECT outcome, fod_id AS fire_id, discovery_date, cont_date,
    discovery_date + unnest(if(cont_date < discovery_date, [NULL], range(cont_date - discovery_date + 1)))::INTEGER
        AS fire_date,
    latitude, longitude
FROM changes
