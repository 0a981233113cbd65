-- Each worded question's prompt.
-- uses: nearest_notes
SELECT question_id, coalesce(ids, []) AS doc_ids, coalesce(texts, '') AS context,
       concat_ws(
           chr(10),
           'Act as an assistant for data engineering. '
               || 'Answer the question from the context that follows, and say so if the answer is not there.',
           '', 'Context:', context, '', 'Question:', question
       ) AS prompt
FROM questions LEFT JOIN (
    SELECT question_id, list(doc_id ORDER BY place) AS ids,
           string_agg(coalesce(doc_text, ''), chr(10) || chr(10) ORDER BY place) AS texts
    FROM nearest_notes WHERE place <= 3 GROUP BY question_id
) USING (question_id)
WHERE question <> ''
