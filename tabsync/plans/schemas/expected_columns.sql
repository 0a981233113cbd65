-- The baseline of each catalog table.
-- uses: recorded_columns
SELECT database_name, table_name, column_name, ordinal_position, data_type
FROM (SELECT DISTINCT database_name, table_name FROM catalog_columns)
JOIN recorded_columns ON source_system = 'MYSQL' AND source_table = table_name
