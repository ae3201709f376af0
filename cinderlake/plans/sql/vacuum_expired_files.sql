SELECT file_path, stored_table, size_bytes, modified_at
FROM storage_files ANTI JOIN live_files USING (file_path)
WHERE modified_at < TIMESTAMPTZ '2023-01-04 00:00:00+00'
    AND len([part FOR part IN string_split(file_path, '/') IF part[1] IN ('_', '.')]) = 0
