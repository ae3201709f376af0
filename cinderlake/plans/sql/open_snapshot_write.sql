SELECT snapshot_date, incident_id, revision, unit_id, acres, percent_contained
FROM daily_records
WHERE cont_date IS NULL
