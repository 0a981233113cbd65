-- The columns of each catalog table's latest scan.
-- uses: scanned_columns
SELECT database_name, table_name, column_name, ordinal_position, data_type
FROM scanned_columns
QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY database_name, table_name)
