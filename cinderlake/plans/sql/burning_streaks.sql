WITH burning AS (
    SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon, fod_id, fire_date,
        fire_date - (dense_rank() OVER (PARTITION BY cell_lat, cell_lon ORDER BY fire_date))::INTEGER AS run
    FROM archive_days WHERE is_located
)
SELECT cell_lat, cell_lon, min(fire_date) AS first_day, max(fire_date) AS last_day,
    count(DISTINCT fire_date)::INTEGER AS day_count, count(DISTINCT fod_id) AS fires
FROM burning
GROUP BY cell_lat, cell_lon, run
