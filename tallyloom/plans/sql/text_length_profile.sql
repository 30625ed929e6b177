WITH texts AS (
    SELECT
        spam_label,
        review_text,
        length(review_text) AS size,
        count(*) OVER (PARTITION BY spam_label, review_text) AS copies
    FROM reviews
    WHERE review_text IS NOT NULL AND spam_label IS NOT NULL
)
SELECT
    spam_label,
    count(*) AS text_count,
    count(DISTINCT review_text) AS distinct_texts,
    first(review_text ORDER BY copies DESC, review_text) AS top_text,
    max(copies) AS top_count,
    avg(size) AS mean_length,
    stddev_samp(size) AS std_length,
    min(size)::INT AS min_length,
    median(size) AS median_length,
    max(size)::INT AS max_length
FROM texts
GROUP BY 1
