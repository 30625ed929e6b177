WITH usage AS (
    SELECT
        shopper_id,
        CASE WHEN isfinite(session_length) THEN session_length END AS a,
        CASE WHEN isfinite(app_time) THEN app_time END AS b,
        CASE WHEN isfinite(site_time) THEN site_time END AS c,
        CASE WHEN isfinite(membership_years) THEN membership_years END AS d
    FROM shoppers
)
SELECT
    shopper_id,
    (a - avg(a) OVER ()) / coalesce(nullif(stddev_pop(a) OVER (), 0), 1) AS session_length,
    (b - avg(b) OVER ()) / coalesce(nullif(stddev_pop(b) OVER (), 0), 1) AS app_time,
    (c - avg(c) OVER ()) / coalesce(nullif(stddev_pop(c) OVER (), 0), 1) AS site_time,
    (d - avg(d) OVER ()) / coalesce(nullif(stddev_pop(d) OVER (), 0), 1) AS membership_years
FROM usage
