SELECT fod_id, latitude, longitude, nearest.unit_id, nearest.distance_km
FROM (
    SELECT fod_id, f.latitude, f.longitude, min({
        distance_km: 2 * 6371 * asin(sqrt(sin(radians(u.latitude - f.latitude) / 2) ^ 2
            + cos(radians(f.latitude)) * cos(radians(u.latitude)) * sin(radians(u.longitude - f.longitude) / 2) ^ 2)),
        unit_id: unit_id}) AS nearest
    FROM located f LEFT JOIN reporting_units u ON abs(u.latitude) <= 90 AND abs(u.longitude) <= 180
    GROUP BY ALL
)
