SELECT DISTINCT fod_id, discovery_date, cont_date, latitude, longitude, fire_date,
    (fire_date - discovery_date + 1)::INTEGER AS day_number, (cont_date - fire_date)::INTEGER AS days_left
FROM archive_days
WHERE fire_date = (SELECT fire_date FROM archive_days GROUP BY 1 ORDER BY count(DISTINCT fod_id) DESC, 1 LIMIT 1)
