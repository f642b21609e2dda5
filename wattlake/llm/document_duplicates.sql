WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), members AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sets AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM members JOIN sets USING (doc_id)) a JOIN (FROM members JOIN sets USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, any_value(size) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sets USING (doc_id)
GROUP BY doc_id
