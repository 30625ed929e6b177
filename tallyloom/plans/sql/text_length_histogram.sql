WITH observed AS (
    SELECT spam_label, length(review_text)::DOUBLE AS v
    FROM reviews
    WHERE review_text IS NOT NULL AND spam_label IS NOT NULL
), ranges AS (
    SELECT spam_label, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM observed
    GROUP BY 1
), binned AS (
    SELECT spam_label, least(floor(50 * (v - lo) / (hi - lo)), 49)::INT AS bin_no, count(*) AS n
    FROM observed JOIN ranges USING (spam_label)
    GROUP BY 1, 2
)
SELECT
    spam_label,
    bin_no,
    lo + bin_no * (hi - lo) / 50 AS bin_start,
    bin_start + (hi - lo) / 50 AS bin_end,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (spam_label, bin_no)
