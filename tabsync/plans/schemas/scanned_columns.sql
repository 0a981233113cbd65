-- One row per scan of a table and lower-cased column name.
SELECT * REPLACE (lower(column_name) AS column_name)
FROM catalog_columns c
QUALIFY row_number() OVER (
    PARTITION BY database_name, table_name, scanned_at, lower(c.column_name)
    ORDER BY ordinal_position DESC, data_type DESC, column_type DESC
) = 1
