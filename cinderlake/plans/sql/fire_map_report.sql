SELECT fire_date, floor(2 * latitude)::INTEGER AS cell_lat, floor(2 * longitude)::INTEGER AS cell_lon,
    count(DISTINCT fod_id) AS active_fires, count(DISTINCT fod_id) FILTER (fire_date = discovery_date) AS new_fires
FROM archive_days WHERE is_located
GROUP BY ALL
