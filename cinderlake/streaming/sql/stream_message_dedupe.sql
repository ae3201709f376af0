SELECT DISTINCT message_id, received_at, event_at, incident_id, unit_id, event_type, payload,
    make_timestamp(epoch_us(event_at))::DATE AS event_date
FROM incident_messages
