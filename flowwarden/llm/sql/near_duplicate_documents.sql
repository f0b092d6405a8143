WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))])
               AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a_id, b_id
    FROM shared JOIN sizes AS a ON a.doc_id = a_id JOIN sizes AS b ON b.doc_id = b_id
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT doc_id, b_id FROM reachable JOIN links ON a_id = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
