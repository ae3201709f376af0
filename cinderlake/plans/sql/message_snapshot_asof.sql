SELECT message_id, m.incident_id, event_at, revision, updated_at, acres, percent_contained
FROM messages m LEFT JOIN incident_snapshots s ON s.incident_id = m.incident_id AND updated_at <= event_at
WHERE m.incident_id IS NOT NULL AND event_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY updated_at DESC, revision DESC, snapshot_date DESC) = 1
