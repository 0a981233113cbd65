-- How many of the questions that name a table find a note on it within each depth.
-- uses: nearest_notes
WITH topics AS (
    SELECT doc_id, lower(source_table) AS word FROM doc_vectors SEMI JOIN usable_notes USING (doc_id)
), first_hits AS (
    SELECT question_id, min(place) AS place
    FROM (
        SELECT question_id, unnest(regexp_extract_all(lower(question), '[a-z0-9_]+')) AS word
        FROM usable_questions
    ) JOIN topics USING (word) LEFT JOIN nearest_notes USING (question_id, doc_id)
    GROUP BY question_id
)
SELECT k, count(question_id) AS question_count, count(*) FILTER (place <= k) AS hit_count,
       hit_count / nullif(question_count, 0) AS hit_rate
FROM (VALUES (1), (3), (25)) depths(k) LEFT JOIN first_hits ON true
GROUP BY k
