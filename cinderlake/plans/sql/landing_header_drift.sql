WITH headers AS (
    SELECT file_path, [lower(trim(n, ' ')) FOR n IN string_split(filled[1], chr(9))] AS found,
        (SELECT list(field_name ORDER BY place) FROM source_fields) AS declared
    FROM file_lines
)
SELECT file_path,
    CASE WHEN found IS NULL THEN 'empty' WHEN found = declared THEN 'ok'
         WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'changed' END AS status,
    coalesce(len(found), 0)::INTEGER AS field_count,
    if(found IS NULL, NULL, coalesce(array_to_string(
        list_sort([n FOR n IN declared IF NOT list_contains(found, n)]), ','), '')) AS missing_fields,
    if(found IS NULL, NULL, coalesce(array_to_string(
        list_sort(list_distinct([n FOR n IN found IF NOT list_contains(declared, n)])), ','), '')) AS extra_fields
FROM headers
