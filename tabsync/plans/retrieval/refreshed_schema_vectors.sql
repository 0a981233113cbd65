-- What bringing the index of 1 May 2025 up to date does to each source.
-- uses: schema_vectors, past_columns
WITH old AS (
    SELECT source_system, source_table, 'Table: ' || source_table || chr(10) || 'Columns: ' || string_agg(
        column_name || ' (' || coalesce(data_type, 'None') || ')', ', '
        ORDER BY ordinal_position NULLS LAST, column_name
    ) AS old_text
    FROM past_columns
    GROUP BY source_system, source_table
)
SELECT source_system, source_table,
       CASE WHEN old_text IS NULL THEN 'added' WHEN doc_text IS NULL THEN 'dropped'
            WHEN old_text = doc_text THEN 'kept' ELSE 'changed' END AS refresh_action,
       doc_text, embedding
FROM schema_vectors FULL JOIN old USING (source_system, source_table)
