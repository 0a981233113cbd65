-- The schema log after the differences of all unambiguous tables have been appended.
-- uses: drift_actions
SELECT * EXCLUDE (recorded_at) FROM schema_log
UNION ALL
SELECT 'MYSQL', table_name, column_name, ordinal_position, data_type, action_type, NULL, NULL,
       (SELECT coalesce(max(schema_version), 0) + 1 FROM schema_log
        WHERE source_system = 'MYSQL' AND source_table = table_name)
FROM drift_actions
WHERE table_name IN (SELECT table_name FROM catalog_columns GROUP BY 1 HAVING count(DISTINCT database_name) = 1)
