WITH facts(report_date, unit_id, is_record, acres, quantity) AS (
    SELECT snapshot_date, unit_id, true, acres, NULL FROM daily_records WHERE cont_date IS NULL
    UNION ALL
    SELECT make_timestamp(epoch_us(event_at))::DATE, unit_id, false, NULL,
        list_sum([TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER)
                  FOR item IN json_extract(body, '$.resources[*]')
                  IF json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT')])
    FROM messages WHERE kind = 'DISPATCHED' AND event_at IS NOT NULL
), dated AS (
    SELECT *, report_date IN (SELECT snapshot_date FROM incident_snapshots) AS has_snapshot FROM facts
)
SELECT report_date, agency,
    if(has_snapshot, count(*) FILTER (is_record), NULL) AS open_incidents,
    if(has_snapshot, coalesce(sum(acres), 0), NULL)::DECIMAL(22, 2) AS open_acres,
    count(*) FILTER (NOT is_record) AS dispatches, coalesce(sum(quantity), 0)::BIGINT AS resources_sent
FROM dated LEFT JOIN reporting_units USING (unit_id)
GROUP BY report_date, agency, has_snapshot
