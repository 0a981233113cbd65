-- The live columns of every source as of 1 May 2025.
SELECT source_system, source_table, column_name, ordinal_position, data_type, as_of_version
FROM schema_log JOIN (
    SELECT source_system, source_table, max(schema_version) AS as_of_version
    FROM schema_log WHERE recorded_at <= TIMESTAMP '2025-05-01' GROUP BY ALL
) USING (source_system, source_table)
WHERE schema_version <= as_of_version
QUALIFY row_number() OVER (
    PARTITION BY source_system, source_table, column_name ORDER BY schema_version DESC
) = 1 AND action_type <> 'REMOVE'
