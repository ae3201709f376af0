SELECT discovery_date,
    if(a.cont_date < discovery_date,
       make_date(year(discovery_date) + 1, 1, 1) + (dayofyear(a.cont_date) - 1)::INTEGER, a.cont_date) AS cont_date,
    latitude, longitude, fod_id, a.cont_date < discovery_date AS repaired
FROM fire_archive a
