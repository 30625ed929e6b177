WITH binned AS (
    SELECT
        shopper_id,
        churned,
        measure,
        least(coalesce(floor(10 * (v - min(v) OVER own) / nullif(max(v) OVER own - min(v) OVER own, 0)), 0), 9)::INT
            AS bin
    FROM (UNPIVOT shoppers ON session_length, app_time, site_time, membership_years INTO NAME measure VALUE v)
    WHERE isfinite(v)
    WINDOW own AS (PARTITION BY measure)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, churned, a.bin AS bin_a, b.bin AS bin_b, count(*) AS row_count
FROM binned a JOIN binned b USING (shopper_id, churned)
WHERE a.measure < b.measure
GROUP BY ALL
