-- The stand-in vector of every different text in the dataset; the empty text stands for null too.
-- uses: schema_texts
WITH texts AS (
    SELECT row_number() OVER (ORDER BY text) AS text_no, text
    FROM (
        SELECT text FROM documents UNION SELECT text FROM benchmark UNION SELECT question FROM questions
        UNION SELECT doc_text FROM schema_texts UNION SELECT ''
    )
), counts AS (
    SELECT text_no, ('0x' || md5(token)[1:8])::BIGINT % 768 AS slot, count(*) AS n
    FROM (SELECT text_no, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS token FROM texts)
    GROUP BY ALL
), vectors AS (
    SELECT text_no, coalesce(sum(n), 0)::BIGINT AS token_count,
           list(coalesce(n / sqrt(squares), 0)::FLOAT ORDER BY slot) AS embedding
    FROM (
        SELECT *, sum(n * n) OVER (PARTITION BY text_no) AS squares
        FROM (SELECT text_no, unnest(range(768)) AS slot FROM texts) LEFT JOIN counts USING (text_no, slot)
    )
    GROUP BY text_no
)
SELECT text, token_count, embedding FROM texts JOIN vectors USING (text_no)
