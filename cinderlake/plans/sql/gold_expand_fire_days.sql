SELECT fod_id AS fire_id, discovery_date, cont_date, fire_date, latitude, longitude FROM archive_days
UNION ALL
SELECT fod_id, discovery_date, cont_date, NULL, latitude, longitude FROM fire_archive WHERE cont_date < discovery_date
