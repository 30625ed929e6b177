SELECT
    job_title,
    count(*) AS row_count,
    avg(yearly_spend) AS mean_spend,
    mean_spend - 1.96 * stddev_samp(yearly_spend) / sqrt(row_count) AS interval_low,
    mean_spend + 1.96 * stddev_samp(yearly_spend) / sqrt(row_count) AS interval_high
FROM shoppers
WHERE isfinite(yearly_spend) AND job_title IS NOT NULL
GROUP BY 1
