WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT
        doc_id,
        item_id,
        width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON item_id IS NULL OR width = least(len(words), 13)
), hits AS (
    SELECT document.doc_id, item.item_id, unnest(range(document.start, document.start + document.width)) AS word_no
    FROM runs document JOIN runs item USING (run)
    WHERE document.item_id IS NULL AND item.item_id IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(totals.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE item_id IS NULL
