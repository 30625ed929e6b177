SELECT
    specific_type,
    count(point_change) AS value_count,
    avg(point_change) AS mean_value,
    stddev_samp(point_change) AS std_sample,
    stddev_pop(point_change) AS std_population,
    min(point_change) AS min_value,
    quantile_cont(point_change, 0.25) AS q1,
    quantile_cont(point_change, 0.5) AS median_value,
    quantile_cont(point_change, 0.75) AS q3,
    max(point_change) AS max_value
FROM point_ledger
GROUP BY ROLLUP (specific_type)
HAVING grouping(specific_type) = 1 OR specific_type IS NOT NULL
