SELECT to_timestamp((floor(epoch(event_at) / 3600) - back) * 3600) AS window_start, agency,
    count(*) AS messages, count(*) FILTER (kind = 'DISPATCHED') AS dispatches
FROM (SELECT *, unnest(range(6)) AS back FROM messages WHERE event_at IS NOT NULL)
LEFT JOIN reporting_units USING (unit_id)
GROUP BY 1, 2
