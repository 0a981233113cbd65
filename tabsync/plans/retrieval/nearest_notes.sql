-- The 25 nearest notes of each question, by comparing all pairs.
-- uses: usable_notes, usable_questions
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id)::INTEGER AS place,
       doc_id, distance, doc_text
FROM (
    SELECT question_id, doc_id, doc_text, round(list_sum(list_transform(
        list_zip(q.embedding, d.embedding), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2
    )), 6) AS distance
    FROM usable_questions q, usable_notes d
)
QUALIFY place <= 25
