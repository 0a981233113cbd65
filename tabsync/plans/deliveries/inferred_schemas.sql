-- The first type that all values of each file column fit.
-- uses: file_cells
SELECT file_id, column_name, ordinal_position,
       CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_boolean) THEN 'boolean' ELSE 'string' END AS data_type,
       count(cell) AS value_count
FROM file_cells
GROUP BY file_id, column_name, ordinal_position
