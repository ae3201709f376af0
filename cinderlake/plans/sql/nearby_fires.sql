SELECT fod_id_a, fod_id_b, min(km) AS distance_km, min(days) AS days_apart
FROM neighbours WHERE km <= 1 AND fod_id_a < fod_id_b
GROUP BY ALL
