WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), passages AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM worded
    WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM worded
    WHERE doc_id IS NOT NULL
), stretches AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM placed, (SELECT DISTINCT width FROM passages)
    QUALIFY start + width - 1 <= n_words
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM stretches JOIN passages USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
