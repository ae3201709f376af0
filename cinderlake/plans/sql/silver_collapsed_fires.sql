SELECT discovery_date, cont_date, latitude, longitude, fod_id AS dropped_fod_id, kept_fod_id, count(*) AS dropped_lines
FROM (
    SELECT *, first_value(fod_id) OVER (
        PARTITION BY discovery_date, cont_date, latitude, longitude ORDER BY extraction_date, fod_id) AS kept_fod_id
    FROM cleansed
)
WHERE fod_id <> kept_fod_id
GROUP BY ALL
