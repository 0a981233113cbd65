-- The text and stand-in vector of every source.
-- uses: hashed_texts
SELECT source_system, source_table, doc_text, embedding FROM schema_texts JOIN hashed_texts ON text = doc_text
