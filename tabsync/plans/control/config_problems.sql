-- Each config's problems.
-- uses: config_keys
WITH located AS (
    SELECT *, upper(source_system) AS system, list_sort(key_columns) AS key_set,
           CASE upper(source_system) WHEN 'CSV' THEN file_path WHEN 'MYSQL' THEN source_database END AS place
    FROM config_keys
), complete AS (
    SELECT * FROM located
    WHERE trim(place, ' ') <> '' AND trim(source_table, ' ') <> '' AND trim(primary_key, ' ') <> ''
      AND target_name IS NOT NULL
)
SELECT config_id, 'incomplete' AS problem FROM located ANTI JOIN complete USING (config_id)
UNION
SELECT a.config_id, 'duplicate'
FROM complete a JOIN complete b USING (system, place, source_table, target_name) WHERE b.config_id < a.config_id
UNION
SELECT a.config_id, 'baseline_clash'
FROM complete a JOIN complete b USING (system, source_table) WHERE a.place <> b.place
UNION
SELECT a.config_id, 'key_clash'
FROM complete a JOIN complete b USING (target_name) WHERE a.key_set <> b.key_set
