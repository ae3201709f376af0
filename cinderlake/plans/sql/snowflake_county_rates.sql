WITH totals AS (
    SELECT c.state, c.fips_code, county_name, land_km2, population,
        count(fod_id) AS fires, coalesce(sum(known_size), 0) AS acres
    FROM counties c LEFT JOIN fires ON c.state = state_code AND c.fips_code = county_code
    GROUP BY ALL
)
SELECT state, fips_code, county_name, fires, acres,
    if(land_km2 > 0, 1000 * fires / land_km2, NULL) AS per_1000_km2,
    if(population > 0, 10000 * fires / population, NULL) AS per_10000_people,
    fires / nullif(sum(fires) OVER (PARTITION BY state), 0) AS state_share
FROM totals
