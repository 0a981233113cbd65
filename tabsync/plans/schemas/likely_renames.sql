-- The removals and additions that match each other and nothing else.
WITH entries AS (
    SELECT *, lag(ordinal_position) OVER timeline AS old_position, lag(data_type) OVER timeline AS old_type
    FROM (SELECT DISTINCT * FROM schema_log)
    WINDOW timeline AS (PARTITION BY source_system, source_table, column_name ORDER BY schema_version)
)
SELECT source_system, source_table, schema_version, r.column_name AS old_column_name,
       a.column_name AS new_column_name, a.ordinal_position, a.data_type
FROM entries r JOIN entries a USING (source_system, source_table, schema_version)
WHERE r.action_type = 'REMOVE' AND a.action_type = 'ADD'
  AND r.old_position = a.ordinal_position AND r.old_type = a.data_type
QUALIFY count(*) OVER (PARTITION BY source_system, source_table, schema_version, r.column_name) = 1
    AND count(*) OVER (PARTITION BY source_system, source_table, schema_version, a.column_name) = 1
