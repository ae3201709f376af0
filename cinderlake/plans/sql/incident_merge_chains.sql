WITH RECURSIVE mergers AS MATERIALIZED (
    SELECT incident_id, merged_into FROM last_records
), walks(incident_id, visited, next_id) AS (
    SELECT incident_id, [incident_id], merged_into FROM mergers
    UNION ALL
    SELECT w.incident_id, list_append(visited, next_id), merged_into
    FROM walks w JOIN mergers m ON m.incident_id = next_id WHERE NOT list_contains(visited, next_id)
)
SELECT incident_id,
    CASE WHEN next_id IS NULL THEN 'resolved' WHEN list_contains(visited, next_id) THEN 'loop'
         ELSE 'dangling' END AS status,
    if(next_id IS NULL, visited[-1], NULL) AS final_incident_id,
    if(next_id IS NULL, len(visited) - 1, NULL)::INTEGER AS hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY len(visited) DESC) = 1
