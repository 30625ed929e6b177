SELECT review_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT review_id, regexp_extract_all(review_text, '[^\t-\r\x{85}\pZ]+') AS words FROM reviews)
