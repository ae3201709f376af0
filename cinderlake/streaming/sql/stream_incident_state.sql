SELECT incident_id, count(*) AS messages, min(event_at) AS first_event_at, max(event_at) AS last_event_at,
    last(measures[1] ORDER BY event_at, message_id) FILTER (measures[1] IS NOT NULL) AS acres,
    bool_or(kind = 'CONTAINED') AS contained
FROM messages WHERE incident_id IS NOT NULL AND event_at IS NOT NULL
GROUP BY 1
