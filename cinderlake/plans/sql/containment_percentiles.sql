SELECT cause_code, count(*) AS fires, count(days) AS timed_fires, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days, quantile_cont(days, 0.99) AS p99_days
FROM (SELECT cause_code, if(julian_end >= julian_start, julian_end - julian_start, NULL) AS days FROM fires)
GROUP BY 1
