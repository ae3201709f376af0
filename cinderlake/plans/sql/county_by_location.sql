WITH places AS (
    SELECT DISTINCT fod_id, latitude, longitude FROM located
), edges AS (
    SELECT state, fips_code, county_name, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM counties
    WHERE len(outline) >= 3
        AND len([v FOR v IN outline IF abs(v.latitude) <= 90 AND abs(v.longitude) <= 180]) = len(outline)
), inside AS (
    SELECT fod_id, latitude, longitude, state, fips_code, county_name
    FROM places JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
    WHERE longitude < a.longitude + (latitude - a.latitude) / (b.latitude - a.latitude) * (b.longitude - a.longitude)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT * FROM places LEFT JOIN inside USING (fod_id, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY fod_id, latitude, longitude ORDER BY state, fips_code) = 1
