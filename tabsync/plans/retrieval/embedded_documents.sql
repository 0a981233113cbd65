-- The stand-in vector of every document.
-- uses: hashed_texts
SELECT doc_id, token_count, embedding FROM documents d JOIN hashed_texts h ON h.text = coalesce(d.text, '')
