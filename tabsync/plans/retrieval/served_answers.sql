-- The answers when the stand-in plays the served model: the first paragraph of each prompt's context.
-- uses: filled_prompts
SELECT question_id, doc_ids, split_part(context || chr(10) || chr(10), chr(10) || chr(10), 1) AS answer,
       NULL::VARCHAR AS error
FROM filled_prompts
