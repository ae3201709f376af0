WITH burning AS (
    SELECT DISTINCT floor(latitude / 4)::INTEGER AS cell_lat, floor(longitude / 4)::INTEGER AS cell_lon,
        fod_id, fire_date
    FROM archive_days WHERE is_located
), years AS (
    SELECT cell_lat, cell_lon, year(fire_date)::INTEGER AS calendar_year, count(*) AS fire_days,
        list(fire_date ORDER BY fire_date) AS days
    FROM burning GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (days), days[(fire_days + 9) // 10] AS season_start, days[(fire_days + 1) // 2] AS season_middle,
    days[(9 * fire_days + 9) // 10] AS season_end, (season_end - season_start + 1)::INTEGER AS season_days
FROM years
