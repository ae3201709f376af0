SELECT incident_id, fod_id,
    CASE WHEN coalesce(fod_id, '') = '' THEN 'no_id' WHEN line_id IS NULL THEN 'no_report' ELSE 'matched' END AS status,
    acres AS register_acres, known_size AS report_acres, (first_on - r.cont_date)::INTEGER AS days_to_report
FROM last_records r
LEFT JOIN fires USING (fod_id)
LEFT JOIN (SELECT fod_id, min(extraction_date) AS first_on FROM fire_reports WHERE fod_id <> '' GROUP BY 1)
    USING (fod_id)
WHERE r.cont_date IS NOT NULL
