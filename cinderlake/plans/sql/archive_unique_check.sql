SELECT discovery_date, cont_date, latitude, longitude,
    count(*) AS row_count, count(DISTINCT fod_id) AS distinct_ids, min(fod_id) AS least_fod_id
FROM fire_archive
GROUP BY ALL HAVING count(*) > 1
