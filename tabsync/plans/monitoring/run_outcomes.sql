-- Whether each decided run failed, and whether it is held out from training.
SELECT run_id, config_id, status = 'FAILED' AS failed, run_start >= TIMESTAMP '2025-06-01' AS held_out
FROM run_log
WHERE status IN ('SUCCESS', 'FAILED') AND config_id IS NOT NULL AND run_start IS NOT NULL
