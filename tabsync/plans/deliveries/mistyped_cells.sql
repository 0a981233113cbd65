-- The cells that do not fit their column's recorded type.
-- uses: file_cells, recorded_columns
SELECT config_id, file_id, record_no, column_name, r.data_type AS expected_type, cell AS cell_text
FROM load_configs c
JOIN file_cells USING (file_path)
JOIN recorded_columns r USING (source_table, column_name)
WHERE is_active AND upper(c.source_system) = 'CSV' AND r.source_system = 'CSV' AND NOT CASE r.data_type
    WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double WHEN 'boolean' THEN is_boolean END
