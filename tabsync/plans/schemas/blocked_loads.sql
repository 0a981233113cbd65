-- The database configs whose table has drifted.
-- uses: gate_verdicts, config_keys
SELECT config_id, source_database, source_table, is_active, count(*) AS action_count,
       bool_or(primary_key IS NOT NULL AND list_contains(key_columns, column_name)) AS key_affected
FROM gate_verdicts JOIN drift_actions USING (database_name, table_name)
JOIN config_keys ON source_database = database_name AND source_table = table_name
WHERE verdict = 'DRIFTED' AND upper(source_system) = 'MYSQL'
GROUP BY config_id, source_database, source_table, is_active
