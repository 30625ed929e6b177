WITH lengths AS (
    SELECT
        session_length AS v,
        min(v) OVER () - 2 AS lo,
        max(v) OVER () + 2 AS hi,
        (4 * stddev_pop(v) OVER () ** 5 / (3 * count(*) OVER ())) ** 0.2 AS bandwidth
    FROM shoppers
    WHERE isfinite(session_length)
    QUALIFY min(v) OVER () < max(v) OVER ()
), sums AS (
    SELECT
        grid_no,
        x,
        bandwidth,
        sum(exp(-(((x - v) / bandwidth) ** 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS total,
        count(*) AS n
    FROM (SELECT *, lo + grid_no * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM lengths))
    GROUP BY 1, 2, 3
)
SELECT grid_no, x, bandwidth, CASE WHEN total < 1e-12 THEN 0 ELSE total END AS kernel_sum, kernel_sum / n AS density
FROM sums
