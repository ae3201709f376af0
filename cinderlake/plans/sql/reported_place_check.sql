WITH named AS (
    SELECT fod_id, state_code AS state, county_code AS fips_code, lat, lon, outline, c.state IS NOT NULL AS is_known,
        len([v FOR v IN outline IF abs(v.latitude) <= 90 AND abs(v.longitude) <= 180]) = len(outline)
            AND len(outline) >= 3 AS is_drawn
    FROM fires LEFT JOIN counties c ON c.state = state_code AND c.fips_code = county_code
), readings AS (
    SELECT fod_id, outline, unnest(['inside', 'swapped', 'unsigned']) AS reading,
        unnest([lat, lon, lat]) AS latitude, unnest([lon, lat, -lon]) AS longitude
    FROM named WHERE is_drawn
), inside AS (
    SELECT fod_id, reading, latitude, longitude
    FROM (SELECT *, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b FROM readings)
    WHERE latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
        AND longitude < a.longitude + (latitude - a.latitude) / (b.latitude - a.latitude) * (b.longitude - a.longitude)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT fod_id, state, fips_code,
    CASE WHEN reading IS NOT NULL THEN reading
         WHEN NOT coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) THEN 'unlocated'
         WHEN is_drawn THEN 'outside' WHEN is_known THEN 'no_outline' ELSE 'no_county' END AS status,
    latitude, longitude, lat AS reported_latitude, lon AS reported_longitude
FROM named LEFT JOIN inside USING (fod_id)
QUALIFY row_number() OVER (PARTITION BY fod_id ORDER BY reading) = 1
