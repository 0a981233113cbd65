-- The active configs with upper-cased system names.
SELECT * EXCLUDE (is_active)
         REPLACE (upper(source_system) AS source_system, upper(target_system) AS target_system)
FROM load_configs
WHERE is_active
