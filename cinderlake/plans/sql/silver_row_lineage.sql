SELECT c.discovery_date, c.cont_date, c.latitude, c.longitude, c.extraction_date, c.fod_id, line_id, file_id,
    count(*) OVER same_key AS lines, max(c.extraction_date) OVER same_key AS last_delivered
FROM cleansed c JOIN fire_reports USING (line_id)
WINDOW same_key AS (PARTITION BY c.discovery_date, c.cont_date, c.latitude, c.longitude)
QUALIFY row_number() OVER (same_key ORDER BY c.extraction_date, c.fod_id, line_id) = 1
