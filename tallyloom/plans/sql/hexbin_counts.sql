WITH scaled AS (
    SELECT
        coalesce(25 * (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0), 0) AS u,
        coalesce(14 * (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0), 0) AS v
    FROM (SELECT app_time AS x, membership_years AS y FROM shoppers)
    WHERE isfinite(x) AND isfinite(y)
), sided AS (
    SELECT
        *,
        (u - floor(u + 0.5)) ** 2 + 3 * (v - floor(v + 0.5)) ** 2
            < (u - (floor(u) + 0.5)) ** 2 + 3 * (v - (floor(v) + 0.5)) ** 2 AS on_corner
    FROM scaled
)
SELECT
    CASE WHEN on_corner THEN 2 * floor(u + 0.5) ELSE 2 * floor(u) + 1 END::INT AS cell_x,
    CASE WHEN on_corner THEN 2 * floor(v + 0.5) ELSE 2 * floor(v) + 1 END::INT AS cell_y,
    count(*) AS row_count
FROM sided
GROUP BY 1, 2
