SELECT incident_id, if(cont_date IS NULL, 'snapshot', 'archive') AS target,
    snapshot_date, revision, discovery_date, cont_date, acres
FROM last_records
