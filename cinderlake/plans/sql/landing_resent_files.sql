SELECT file_path, first_value(file_path) OVER (same_text ORDER BY modified_at, file_path) AS original_path,
    count(*) OVER same_text AS copies
FROM landing_files WHERE file_text <> ''
WINDOW same_text AS (PARTITION BY file_text)
QUALIFY file_path <> original_path
