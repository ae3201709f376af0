SELECT r.message_id AS report_id, d.message_id AS dispatch_id, r.incident_id,
    (epoch_us(d.event_at) - epoch_us(r.event_at)) // 1000000 AS wait_seconds
FROM messages r LEFT JOIN (FROM messages WHERE kind = 'DISPATCHED') d
    ON d.incident_id = r.incident_id AND d.event_at BETWEEN r.event_at AND r.event_at + INTERVAL 7200 SECOND
WHERE r.kind = 'REPORTED' AND r.incident_id IS NOT NULL AND r.event_at IS NOT NULL
