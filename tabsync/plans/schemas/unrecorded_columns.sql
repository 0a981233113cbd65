-- The catalog's columns that their baseline lacks.
-- uses: present_columns, expected_columns
SELECT * FROM present_columns ANTI JOIN expected_columns USING (database_name, table_name, column_name)
