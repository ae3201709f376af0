WITH parents AS (
    SELECT year(discovery_date)::INTEGER AS discovery_year, count(*) AS silver_rows,
        count(DISTINCT a) AS gold_parents, count(*) FILTER (cont_date < discovery_date) AS undated_rows
    FROM fire_archive a GROUP BY 1
), days AS (
    SELECT year(discovery_date)::INTEGER AS discovery_year, count(*) AS dated,
        count(DISTINCT (fod_id, fire_date)) AS different
    FROM archive_days GROUP BY 1
)
SELECT discovery_year, silver_rows, coalesce(dated, 0) + undated_rows AS gold_rows, gold_parents, undated_rows,
    coalesce(dated - different, 0) AS repeated_days, gold_parents = silver_rows AS passed
FROM parents LEFT JOIN days USING (discovery_year)
