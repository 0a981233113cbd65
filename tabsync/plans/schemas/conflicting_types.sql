-- The types of each column name that has several within one system.
-- uses: recorded_columns
SELECT source_system, column_name, data_type, count(*) AS source_count, min(source_table) AS first_table,
       row_number() OVER (PARTITION BY source_system, column_name ORDER BY count(*) DESC, data_type) = 1
           AS is_usual
FROM recorded_columns
WHERE data_type IS NOT NULL
GROUP BY source_system, column_name, data_type
QUALIFY count(*) OVER (PARTITION BY source_system, column_name) > 1
