WITH titles AS (
    SELECT count(*)::DOUBLE AS rating_count, avg(rating) AS mean_rating
    FROM reviews
    WHERE title IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY title
), observed AS (
    UNPIVOT titles ON rating_count, mean_rating INTO NAME measure VALUE v
), ranges AS (
    SELECT measure, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM observed
    GROUP BY 1
), binned AS (
    SELECT measure, least(floor(70 * (v - lo) / (hi - lo)), 69)::INT AS bin_no, count(*) AS n
    FROM observed JOIN ranges USING (measure)
    GROUP BY 1, 2
)
SELECT
    measure,
    bin_no,
    lo + bin_no * (hi - lo) / 70 AS bin_start,
    bin_start + (hi - lo) / 70 AS bin_end,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(70))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (measure, bin_no)
