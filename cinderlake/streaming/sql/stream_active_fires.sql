SELECT fire_date, count(DISTINCT fod_id) AS active_fires,
    count(DISTINCT fod_id) FILTER (fire_date = discovery_date) AS new_fires
FROM archive_days
GROUP BY 1
