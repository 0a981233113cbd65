-- Whether each catalog table is new, unchanged or drifted.
-- uses: drift_actions
SELECT database_name, table_name,
       CASE WHEN table_name NOT IN (SELECT table_name FROM expected_columns) THEN 'CAPTURED'
            WHEN count(action_type) = 0 THEN 'PASSED' ELSE 'DRIFTED' END AS verdict,
       count(*) FILTER (action_type = 'ADD') AS added, count(*) FILTER (action_type = 'MODIFY') AS modified,
       count(*) FILTER (action_type = 'REMOVE') AS removed
FROM (SELECT DISTINCT database_name, table_name FROM catalog_columns)
LEFT JOIN drift_actions USING (database_name, table_name)
GROUP BY database_name, table_name
