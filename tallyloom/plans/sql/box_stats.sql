WITH boxed AS (
    SELECT
        tier,
        sex,
        yearly_spend AS v,
        quantile_cont(v, 0.25) OVER box AS q1,
        quantile_cont(v, 0.5) OVER box AS median_value,
        quantile_cont(v, 0.75) OVER box AS q3,
        v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM shoppers
    WHERE isfinite(yearly_spend) AND tier IS NOT NULL AND sex IS NOT NULL
    WINDOW box AS (PARTITION BY tier, sex)
)
SELECT
    tier,
    sex,
    count(*) AS value_count,
    q1,
    median_value,
    q3,
    min(v) FILTER (inside) AS low_whisker,
    max(v) FILTER (inside) AS high_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM boxed
GROUP BY ALL
