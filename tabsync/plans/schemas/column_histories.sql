-- Each log entry with the type before it and the entry after it.
SELECT source_system, source_table, column_name, schema_version, action_type, recorded_at,
       lag(type_after) OVER timeline AS type_before, type_after,
       lead(schema_version) OVER timeline AS next_version, lead(recorded_at) OVER timeline AS next_recorded_at
FROM (SELECT DISTINCT *, if(action_type = 'REMOVE', NULL, data_type) AS type_after FROM schema_log)
WINDOW timeline AS (PARTITION BY source_system, source_table, column_name ORDER BY schema_version)
