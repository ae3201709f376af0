WITH links(link, key, found) AS (
    SELECT 'report_to_unit', unit_code, unit_code IN (SELECT unit_id FROM reporting_units) FROM lines
    UNION ALL
    SELECT 'unit_to_parent', parent_unit_id, parent_unit_id IN (SELECT unit_id FROM reporting_units)
    FROM reporting_units
    UNION ALL
    SELECT 'incident_to_report', nullif(fod_id, ''), fod_id IN (SELECT fod_id FROM fires) FROM incident_snapshots
    UNION ALL
    SELECT 'incident_to_absorber', merged_into::VARCHAR, merged_into IN (SELECT incident_id FROM incident_snapshots)
    FROM incident_snapshots
    UNION ALL
    SELECT 'message_to_incident', incident_id::VARCHAR, incident_id IN (SELECT incident_id FROM incident_snapshots)
    FROM incident_messages
    UNION ALL
    SELECT 'message_to_unit', nullif(unit_id, ''), unit_id IN (SELECT unit_id FROM reporting_units)
    FROM incident_messages
    UNION ALL
    SELECT 'report_to_county', to_json([state_code, county_code])::VARCHAR, c.state IS NOT NULL
    FROM lines LEFT JOIN counties c ON c.state = state_code AND c.fips_code = county_code
    UNION ALL
    SELECT 'receipt_to_file', extraction_date || '/' || file_id,
        EXISTS (FROM fire_reports f WHERE f.extraction_date = r.extraction_date AND f.file_id = r.file_id)
    FROM upload_receipts r
    UNION ALL
    SELECT 'live_file_to_listing', file_path, file_path IN (SELECT file_path FROM storage_files) FROM live_files
)
SELECT link, count(key) AS linked_rows, count(key) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM unnest(['report_to_unit', 'unit_to_parent', 'incident_to_report', 'incident_to_absorber',
             'message_to_incident', 'message_to_unit', 'report_to_county', 'receipt_to_file',
             'live_file_to_listing']) names(link)
LEFT JOIN links USING (link)
GROUP BY 1
