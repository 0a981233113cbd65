-- The catalog's columns whose type is not their baseline's.
-- uses: present_columns, expected_columns
SELECT n.*, o.data_type AS old_data_type
FROM present_columns n JOIN expected_columns o USING (database_name, table_name, column_name)
WHERE n.data_type IS DISTINCT FROM o.data_type
