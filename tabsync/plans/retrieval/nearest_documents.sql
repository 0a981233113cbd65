-- The three documents nearest to each benchmark text, by comparing all pairs.
-- uses: embedded_documents
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY distance, doc_id)::INTEGER AS place,
       doc_id, distance, text AS doc_text
FROM (
    SELECT item_id, doc_id, round(list_distance(h.embedding::DOUBLE[], d.embedding::DOUBLE[]) ** 2, 6) AS distance
    FROM benchmark b JOIN hashed_texts h ON h.text = coalesce(b.text, ''), embedded_documents d
) JOIN documents USING (doc_id)
QUALIFY place <= 3
