-- The whole control table.
SELECT * FROM load_configs
