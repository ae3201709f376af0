WITH paused AS (
    SELECT *, epoch_us(event_at) - lag(epoch_us(event_at)) OVER (PARTITION BY unit_id ORDER BY event_at) AS pause
    FROM messages WHERE unit_id <> '' AND event_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY unit_id ORDER BY event_at) AS spell FROM paused
)
SELECT unit_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at,
    count(*) AS messages, count(*) FILTER (kind = 'DISPATCHED') AS dispatches
FROM numbered
GROUP BY unit_id, spell
