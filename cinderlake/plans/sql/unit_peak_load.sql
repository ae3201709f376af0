WITH loads AS (
    SELECT unit_code, fod_id, fire_date, count(*) OVER (PARTITION BY unit_code, fire_date) AS burning FROM fire_days
)
SELECT unit_code AS unit_id, count(DISTINCT fod_id) AS fires, max(burning) AS peak_fires,
    first(fire_date ORDER BY burning DESC, fire_date) AS peak_date, count(DISTINCT fire_date) AS busy_days
FROM loads
GROUP BY 1
