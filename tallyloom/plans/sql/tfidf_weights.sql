WITH documents AS (
    SELECT review_id, [
        word FOR word IN regexp_extract_all(regexp_replace(review_text, '[[:punct:]]', '', 'g'), '[^\t-\r\x{85}\pZ]+')
        IF lower(word) NOT IN ('a', 'and', 'i', 'in', 'is', 'it', 'my', 'of', 'the', 'to', 'was', 'you')
    ] AS tokens
    FROM reviews
    WHERE review_text IS NOT NULL
), counts AS (
    SELECT review_id, term, count(*) AS term_count
    FROM (SELECT review_id, unnest(tokens) AS term FROM documents)
    GROUP BY 1, 2
), weighted AS (
    SELECT *, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1 AS idf
    FROM counts
)
SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY review_id)) AS weight FROM weighted
