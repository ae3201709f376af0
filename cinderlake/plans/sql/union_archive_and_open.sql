SELECT DISTINCT 'archive' AS origin, fod_id, NULL::BIGINT AS incident_id,
    discovery_date, cont_date, latitude, longitude, NULL::DECIMAL(12, 2) AS acres
FROM fire_archive
UNION ALL
SELECT 'open', fod_id, incident_id, discovery_date, cont_date, latitude, longitude, acres
FROM daily_records
WHERE cont_date IS NULL AND snapshot_date = (SELECT max(snapshot_date) FROM incident_snapshots)
