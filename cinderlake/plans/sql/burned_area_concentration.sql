WITH banded AS (
    SELECT known_size, (100 * row_number() OVER (ORDER BY known_size DESC) - 1) // count(*) OVER () + 1 AS band
    FROM fires WHERE known_size IS NOT NULL
)
SELECT band::INTEGER AS percent_band, count(*) AS fires, sum(known_size) AS acres, min(known_size) AS smallest_acres,
    sum(acres) OVER (ORDER BY band) / nullif(sum(acres) OVER (), 0) AS cumulative_share
FROM banded
GROUP BY band
