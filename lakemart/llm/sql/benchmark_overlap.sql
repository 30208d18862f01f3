WITH document_words AS (
    SELECT doc_id, regexp_extract_all(${llm.lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT
        item_id,
        regexp_extract_all(${llm.lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS passage
    FROM item_words
    WHERE width > 0
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS passage
    FROM document_words, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (width, passage)
)
SELECT
    doc_id,
    len(any_value(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM document_words LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id
