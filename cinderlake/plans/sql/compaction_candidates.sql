SELECT stored_table, partition_value, count(*) AS live_count,
    count(*) FILTER (size_bytes < 1073741824) AS small_count,
    (sum(size_bytes) FILTER (size_bytes < 1073741824))::BIGINT AS small_bytes,
    greatest(ceil(small_bytes / 1073741824), 1)::BIGINT AS files_after
FROM storage_files SEMI JOIN live_files USING (file_path)
GROUP BY 1, 2 HAVING small_count >= 2
