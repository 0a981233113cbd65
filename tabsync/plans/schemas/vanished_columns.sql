-- The baselines' columns that the catalog lacks.
-- uses: present_columns, expected_columns
SELECT database_name, table_name, column_name, data_type AS old_data_type
FROM expected_columns ANTI JOIN present_columns USING (database_name, table_name, column_name)
