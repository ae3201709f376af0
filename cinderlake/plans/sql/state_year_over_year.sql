WITH months AS (
    SELECT state_code AS state, date_trunc('month', start_date)::DATE AS discovery_month, count(*) AS fires
    FROM fires WHERE state_code IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*,
    (sum(m.fires) OVER (PARTITION BY m.state, year(m.discovery_month) ORDER BY m.discovery_month))::BIGINT
        AS year_to_date,
    coalesce(b.fires, 0) AS fires_year_before, m.fires / b.fires AS ratio
FROM months m LEFT JOIN months b ON b.state = m.state AND b.discovery_month = m.discovery_month - INTERVAL 1 YEAR
