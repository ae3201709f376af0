SELECT discovery_date, count(*) AS batch_keys,
    (SELECT count(*) FROM fire_archive a WHERE a.discovery_date = s.discovery_date) AS stored_rows,
    (SELECT count(*) FROM unstored u WHERE u.discovery_date = s.discovery_date) AS inserted_rows
FROM silver s
GROUP BY 1
