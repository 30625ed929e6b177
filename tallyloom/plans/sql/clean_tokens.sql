WITH documents AS (
    SELECT review_id, [
        word FOR word IN regexp_extract_all(regexp_replace(review_text, '[[:punct:]]', '', 'g'), '[^\t-\r\x{85}\pZ]+')
        IF lower(word) NOT IN ('a', 'and', 'i', 'in', 'is', 'it', 'my', 'of', 'the', 'to', 'was', 'you')
    ] AS tokens
    FROM reviews
    WHERE review_text IS NOT NULL
)
SELECT * FROM documents
