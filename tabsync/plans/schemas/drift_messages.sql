-- One message per drifted table.
-- uses: gate_verdicts
SELECT database_name, table_name, count(*) AS action_count,
       string_agg(CASE action_type WHEN 'ADD' THEN 'New column added: ' WHEN 'REMOVE' THEN 'Column removed: '
                  ELSE 'Data type changed: ' END || column_name, chr(10) ORDER BY action_seq) AS message
FROM gate_verdicts JOIN drift_actions USING (database_name, table_name)
WHERE verdict = 'DRIFTED'
GROUP BY database_name, table_name
