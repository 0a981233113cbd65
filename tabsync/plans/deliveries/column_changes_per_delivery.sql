-- The columns that differ between each readable file and the one before it at its path.
-- uses: inferred_schemas
WITH steps AS (
    SELECT file_path, file_id, lag(file_id) OVER turns AS previous_file_id,
           list_distinct(column_names || lag(column_names) OVER turns) AS names
    FROM readable_files
    WINDOW turns AS (PARTITION BY file_path ORDER BY file_id)
    QUALIFY previous_file_id IS NOT NULL
)
SELECT s.*,
       CASE WHEN o.file_id IS NULL THEN 'ADD' WHEN n.file_id IS NULL THEN 'REMOVE' ELSE 'MODIFY' END
           AS action_type,
       o.data_type AS old_data_type, n.data_type
FROM (SELECT * EXCLUDE (names), unnest(names) AS column_name FROM steps) s
LEFT JOIN inferred_schemas o ON o.file_id = s.previous_file_id AND o.column_name = s.column_name
LEFT JOIN inferred_schemas n ON n.file_id = s.file_id AND n.column_name = s.column_name
WHERE action_type <> 'MODIFY' OR (o.data_type <> n.data_type AND o.value_count > 0 AND n.value_count > 0)
