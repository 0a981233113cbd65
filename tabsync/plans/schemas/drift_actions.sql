-- The differences between each catalog table and its baseline, in order.
-- uses: present_columns, expected_columns
SELECT database_name, table_name, column_name,
       row_number() OVER (
           PARTITION BY database_name, table_name
           ORDER BY n.data_type IS NULL, coalesce(n.ordinal_position, o.ordinal_position) NULLS LAST,
                    column_name
       )::INTEGER AS action_seq,
       CASE WHEN o.column_name IS NULL THEN 'ADD' WHEN n.column_name IS NULL THEN 'REMOVE' ELSE 'MODIFY' END
           AS action_type,
       n.ordinal_position, n.data_type, o.data_type AS old_data_type
FROM present_columns n FULL JOIN expected_columns o USING (database_name, table_name, column_name)
WHERE n.column_name IS NULL OR n.data_type IS DISTINCT FROM o.data_type
