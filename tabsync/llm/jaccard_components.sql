-- The groups of documents that are linked by sharing 85 percent of their four-word shingles, from all pairs.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))])
               AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS overlap
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT source, target
    FROM shared JOIN sizes one ON one.doc_id = source JOIN sizes other ON other.doc_id = target
    WHERE 100 * overlap >= 85 * (one.n_shingles + other.n_shingles - overlap)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
