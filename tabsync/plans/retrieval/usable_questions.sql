-- The questions whose vector has 768 finite values.
SELECT * FROM questions
WHERE len(embedding) = 768 AND len(list_filter(embedding, lambda value: isfinite(value))) = 768
