WITH delays AS (
    SELECT message_id, incident_id,
        max(epoch_us(event_at)) OVER (ORDER BY received_at, message_id) - epoch_us(event_at) AS behind
    FROM messages WHERE event_at IS NOT NULL
)
SELECT cutoff_minutes, (SELECT count(*) FROM delays) AS messages,
    count(message_id) AS lost_messages, count(DISTINCT incident_id) AS incidents_affected
FROM (SELECT unnest([10, 60, 1440, 10080]) AS cutoff_minutes)
LEFT JOIN delays ON behind > cutoff_minutes * 60000000::BIGINT
GROUP BY 1
