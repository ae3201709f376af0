WITH dispatches AS (
    SELECT *, coalesce(json_extract(body, '$.resources[*]'), []) AS items FROM messages WHERE kind = 'DISPATCHED'
), numbered AS (
    SELECT *, unnest(if(len(items) = 0, [0], range(1, len(items) + 1)))::INTEGER AS item_no FROM dispatches
)
SELECT message_id, item_no, incident_id, event_at,
    if(json_type(items[item_no], '$.kind') = 'VARCHAR', json_extract_string(items[item_no], '$.kind'), NULL) AS kind,
    if(json_type(items[item_no], '$.quantity') IN ('BIGINT', 'UBIGINT'),
       TRY_CAST(json_extract_string(items[item_no], '$.quantity') AS INTEGER), NULL) AS quantity
FROM numbered
