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
), shape AS (
    SELECT
        (SELECT count(*) FROM documents) AS document_count,
        count(DISTINCT term) AS term_count,
        count(*) AS nonzero_count
    FROM counts
)
SELECT *, 100 * nonzero_count / nullif(document_count * term_count, 0) AS density_percent FROM shape
