WITH actual AS (
    SELECT extraction_date, file_id, count(*) AS n FROM fire_reports GROUP BY ALL
), declared AS (
    SELECT extraction_date, file_id, count(*) AS receipts,
        if(count(*) = count(declared_rows), sum(declared_rows)::BIGINT, NULL) AS declared_rows
    FROM (SELECT DISTINCT * FROM upload_receipts) GROUP BY 1, 2
)
SELECT extraction_date, file_id, coalesce(n, 0) AS actual_rows, declared_rows,
    CASE WHEN n IS NULL THEN 'no_file' WHEN receipts IS NULL THEN 'no_receipt'
         WHEN declared_rows IS NULL THEN 'unstated' WHEN n < declared_rows THEN 'short'
         WHEN n > declared_rows THEN 'over' ELSE 'ok' END AS status
FROM actual FULL JOIN declared USING (extraction_date, file_id)
