-- Each worded question's three nearest schemas, the first of which is the answer.
-- uses: schema_vectors
WITH ranked AS (
    SELECT question_id, source_table, doc_text, row_number() OVER (
        PARTITION BY question_id
        ORDER BY round(list_distance(h.embedding::DOUBLE[], s.embedding::DOUBLE[]) ** 2, 6),
                 source_system, source_table
    ) AS place
    FROM questions JOIN hashed_texts h ON text = question, schema_vectors s
    QUALIFY place <= 3
)
SELECT question_id, coalesce(list(source_table ORDER BY place) FILTER (place > 0), []) AS context_tables,
       coalesce(string_agg(doc_text, chr(10) || chr(10) ORDER BY place), '') AS context,
       max(doc_text) FILTER (place = 1) AS answer
FROM questions LEFT JOIN ranked USING (question_id)
WHERE question <> ''
GROUP BY question_id
