-- One text per entry of the schema log.
SELECT DISTINCT source_system, source_table, column_name, schema_version,
       concat_ws(chr(10), 'Table: ' || source_table, 'Column: ' || column_name,
                 'Type: ' || coalesce(data_type, 'None'), 'Action: ' || action_type) AS doc_text
FROM schema_log
