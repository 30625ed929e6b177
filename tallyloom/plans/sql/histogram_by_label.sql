WITH observed AS (
    SELECT clicked_ad, age AS v FROM shoppers WHERE isfinite(age) AND clicked_ad IS NOT NULL
), ranges AS (
    SELECT clicked_ad, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM observed
    GROUP BY 1
), binned AS (
    SELECT clicked_ad, least(floor(30 * (v - lo) / (hi - lo)), 29)::INT AS bin_no, count(*) AS n
    FROM observed JOIN ranges USING (clicked_ad)
    GROUP BY 1, 2
)
SELECT
    clicked_ad,
    bin_no,
    lo + bin_no * (hi - lo) / 30 AS bin_start,
    bin_start + (hi - lo) / 30 AS bin_end,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (clicked_ad, bin_no)
