SELECT if(body IS NOT NULL AND kind IN ('REPORTED', 'DISPATCHED', 'SIZE_UPDATE', 'CONTAINED', 'HEARTBEAT'),
          lower(kind), 'quarantine') AS target,
    message_id, incident_id, event_at,
    if(target IN ('reported', 'size_update', 'contained'), measures[1], NULL) AS acres,
    if(target = 'reported', measures[2], NULL) AS latitude,
    if(target = 'reported', measures[3], NULL) AS longitude
FROM feed
