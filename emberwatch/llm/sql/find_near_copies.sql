WITH RECURSIVE
texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT
            doc_id,
            unnest([
                array_to_string(words[first:first + 4], ' ')
                FOR first IN generate_series(1, greatest(len(words) - 4, 1))
            ]) AS shingle
        FROM texts
        WHERE len(words) > 0
    )
),
sized AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
),
links AS MATERIALIZED (
    SELECT a.doc_id AS source_id, b.doc_id AS target_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target_id FROM reachable JOIN links ON other_id = source_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reachable
GROUP BY doc_id
