-- The control table after every request has been registered.
SELECT * FROM load_configs
UNION ALL
SELECT (SELECT coalesce(max(config_id), 0) FROM load_configs) + row_number() OVER (ORDER BY request_id),
       coalesce(source_system, 'CSV'), coalesce(source_database, ''), coalesce(source_schema, ''),
       coalesce(source_table, ''), coalesce(file_path, ''), 'POSTGRES', coalesce(target_database, 'etl_db'),
       coalesce(target_schema, 'etl_data'), coalesce(target_table, ''), coalesce(primary_key, ''),
       coalesce(load_type, 'FULL'), true
FROM config_requests
