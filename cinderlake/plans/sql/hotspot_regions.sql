WITH RECURSIVE hot AS MATERIALIZED (
    SELECT [floor(8 * latitude)::INTEGER, floor(8 * longitude)::INTEGER] AS cell, count(DISTINCT fod_id) AS n
    FROM located GROUP BY 1 QUALIFY n > avg(n) OVER ()
), touching AS MATERIALIZED (
    SELECT a.cell AS one, b.cell AS other
    FROM (SELECT cell, cell[1] + unnest([-1, 0, 1]) AS band FROM hot) a
    JOIN hot b ON b.cell[1] = band AND abs(a.cell[2] - b.cell[2]) <= 1
), reached(origin, cell) AS (
    SELECT one, one FROM touching GROUP BY 1 HAVING one = min(other)
    UNION
    SELECT origin, other FROM reached JOIN touching ON cell = one WHERE other > origin
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, n AS fires, region[1] AS region_lat, region[2] AS region_lon,
    count(*) OVER (PARTITION BY region) AS region_cells, (sum(n) OVER (PARTITION BY region))::BIGINT AS region_fires
FROM hot JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY 1) USING (cell)
