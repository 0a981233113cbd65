-- Each active CSV config with the readable files at its path that hold its key.
-- uses: config_keys, readable_files
SELECT config_id, file_id, column_names, key_columns
FROM config_keys JOIN readable_files USING (file_path)
WHERE is_active AND upper(source_system) = 'CSV' AND list_has_all(column_names, key_columns)
