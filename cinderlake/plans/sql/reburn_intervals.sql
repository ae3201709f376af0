WITH gaps AS (
    SELECT *, (day - lag(day) OVER (PARTITION BY cell_lat, cell_lon ORDER BY day))::INTEGER AS gap
    FROM (
        SELECT DISTINCT floor(64 * latitude)::INTEGER AS cell_lat, floor(64 * longitude)::INTEGER AS cell_lon,
            discovery_date AS day
        FROM located
    )
)
SELECT cell_lat, cell_lon, count(*) AS start_days, min(day) AS first_date, max(day) AS last_date,
    min(gap) AS shortest_gap, max(gap) AS longest_gap
FROM gaps
GROUP BY ALL HAVING count(*) > 1
