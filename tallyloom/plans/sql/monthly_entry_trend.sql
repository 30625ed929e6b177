WITH monthly AS (
    SELECT
        split_part(short_describe, ':', 1) AS reason,
        datediff('month', DATE '2018-10-01', create_date::DATE) AS x,
        count(*) AS y
    FROM point_ledger
    WHERE create_date IS NOT NULL AND short_describe IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    reason,
    count(*) AS month_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM monthly
GROUP BY 1
