WITH means AS (
    SELECT rating, measure, avg(amount) AS mean
    FROM (
        SELECT
            rating,
            unnest(['cool', 'useful', 'funny', 'text_length']) AS measure,
            unnest([cool, useful, funny, length(review_text)]) AS amount
        FROM reviews
        WHERE review_text IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
    )
    WHERE amount IS NOT NULL
    GROUP BY 1, 2
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.mean AS x, b.mean AS y
    FROM means a JOIN means b USING (rating)
), cells AS (
    SELECT measure_a, unnest(['cool', 'useful', 'funny', 'text_length']) AS measure_b
    FROM (SELECT unnest(['cool', 'useful', 'funny', 'text_length']) AS measure_a)
)
SELECT measure_a, measure_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM cells LEFT JOIN paired USING (measure_a, measure_b)
GROUP BY 1, 2
