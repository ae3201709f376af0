WITH daily AS (
    SELECT floor(latitude / 4)::INTEGER AS cell_lat, floor(longitude / 4)::INTEGER AS cell_lon, discovery_date,
        count(DISTINCT fod_id) AS new_fires
    FROM located GROUP BY ALL
), baselines AS (
    SELECT d.*, coalesce(sum(b.new_fires), 0) AS s, coalesce(sum(b.new_fires * b.new_fires), 0) AS q
    FROM daily d LEFT JOIN daily b
        ON b.cell_lat = d.cell_lat AND b.cell_lon = d.cell_lon AND d.discovery_date - b.discovery_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (s, q), s / 28 AS baseline_mean, sqrt(28 * q - s * s) / 28 AS baseline_sd
FROM baselines
WHERE new_fires >= 3 AND 28 * new_fires - s > sqrt(9 * (28 * q - s * s))
