-- The canonical source and target table of each config that names both.
SELECT config_id, lower(trim(source_table, ' ')) AS source, lower(trim(target_table, ' ')) AS target
FROM load_configs
WHERE source <> '' AND target <> ''
