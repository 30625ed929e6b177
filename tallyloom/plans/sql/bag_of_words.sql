WITH documents AS (
    SELECT review_id, regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}') AS tokens FROM reviews
), counts AS (
    SELECT review_id, term, count(*) AS term_count
    FROM (SELECT review_id, unnest(tokens) AS term FROM documents)
    GROUP BY 1, 2
)
SELECT review_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, term_count FROM counts
