-- How the keys of each keyed delivery compare with those of the config's previous one.
-- uses: screened_records
WITH steps AS (
    SELECT config_id, file_id, lead(file_id) OVER (PARTITION BY config_id ORDER BY file_id) AS next_id
    FROM keyed_deliveries
), states AS (
    SELECT config_id, file_id, key_values, column_names, cells
    FROM screened_records
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY config_id, file_id, key_values ORDER BY record_no DESC) = 1
), earlier AS (
    SELECT config_id, next_id AS file_id, key_values, column_names AS old_names, cells AS old_cells
    FROM states JOIN steps USING (config_id, file_id)
), fates AS (
    SELECT config_id, file_id, CASE
        WHEN old_cells IS NULL THEN 'new'
        WHEN cells IS NULL THEN 'vanished'
        WHEN len(list_filter(column_names, lambda name, i: list_contains(old_names, name)
                 AND cells[i] IS DISTINCT FROM old_cells[list_position(old_names, name)])) > 0 THEN 'changed'
        ELSE 'unchanged' END AS fate
    FROM states FULL JOIN earlier USING (config_id, file_id, key_values)
)
SELECT config_id, file_id, count(*) FILTER (fate = 'new') AS new_keys,
       count(*) FILTER (fate = 'changed') AS changed_keys,
       count(*) FILTER (fate = 'unchanged') AS unchanged_keys,
       count(*) FILTER (fate = 'vanished') AS vanished_keys
FROM steps LEFT JOIN fates USING (config_id, file_id)
GROUP BY config_id, file_id
