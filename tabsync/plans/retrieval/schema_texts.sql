-- One text per source.
-- uses: recorded_columns
SELECT source_system, source_table, count(*) AS column_count,
       'Table: ' || source_table || chr(10) || 'Columns: ' || string_agg(
           column_name || ' (' || coalesce(data_type, 'None') || ')', ', '
           ORDER BY ordinal_position NULLS LAST, column_name
       ) AS doc_text
FROM recorded_columns
GROUP BY source_system, source_table
