-- The tables that blocked loads reach.
-- uses: blocked_loads, reachable_tables
WITH starts AS (
    SELECT config_id, lower(trim(target_table, ' ')) AS table_name, 1 AS distance
    FROM load_configs SEMI JOIN blocked_loads USING (config_id)
    WHERE table_name <> ''
), reached AS (
    SELECT * FROM starts
    UNION ALL
    SELECT config_id, downstream_table, hops + 1 FROM starts JOIN reachable_tables ON upstream_table = table_name
)
SELECT table_name, count(DISTINCT config_id) AS blocked_configs, min(distance) AS hops,
       first(config_id ORDER BY distance, config_id) AS nearest_config_id
FROM reached
GROUP BY table_name
