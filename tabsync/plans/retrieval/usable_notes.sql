-- The notes whose vector has 768 finite values.
SELECT doc_id, doc_text, embedding FROM doc_vectors
WHERE len(embedding) = 768 AND len(list_filter(embedding, lambda value: isfinite(value))) = 768
