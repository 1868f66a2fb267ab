"""DuckDB SQL reference implementations of the exact corpus queries."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT source, target
    FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
