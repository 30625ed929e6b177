WITH documents AS (
    SELECT
        review_id, rating::INT AS stars, rating = 5 AS positive, abs(review_id % 10) < 3 AS is_test,
        regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}') AS tokens
    FROM reviews
    WHERE review_text IS NOT NULL AND rating IN (1, 5)
), counts AS (
    SELECT review_id, term, count(*) AS term_count
    FROM (SELECT review_id, unnest(tokens) AS term FROM documents)
    GROUP BY 1, 2
), train AS (
    SELECT * FROM documents WHERE NOT is_test
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM train)) / (1 + count(*))) + 1 AS idf
    FROM counts JOIN train USING (review_id)
    GROUP BY 1
), weights AS (
    SELECT
        review_id, term, 'tfidf' AS weighting,
        term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
    UNION ALL
    SELECT review_id, term, 'counts', term_count FROM counts
), masses AS (
    SELECT weighting, term, 1 + sum(weight * positive::INT) AS pro, 1 + sum(weight * (NOT positive)::INT) AS contra
    FROM weights JOIN train USING (review_id)
    GROUP BY 1, 2
), model AS (
    SELECT weighting, term, ln(pro / sum(pro) OVER whole) - ln(contra / sum(contra) OVER whole) AS log_ratio
    FROM masses
    WINDOW whole AS (PARTITION BY weighting)
), evidence AS (
    SELECT review_id, weighting, sum(weight * log_ratio) AS total
    FROM weights JOIN model USING (weighting, term)
    GROUP BY 1, 2
), prior AS (
    SELECT ln(nullif(count(*) FILTER (positive), 0) / nullif(count(*) FILTER (NOT positive), 0)) FROM train
), scored AS (
    SELECT review_id, weighting, stars, (SELECT * FROM prior) + coalesce(total, 0) AS log_odds
    FROM (SELECT *, unnest(['counts', 'tfidf']) AS weighting FROM documents WHERE is_test)
    LEFT JOIN evidence USING (review_id, weighting)
)
SELECT *, CASE WHEN log_odds > 0 THEN 5 WHEN log_odds <= 0 THEN 1 END AS prediction FROM scored
