-- The duration of each successful run, and whether the run is held out from training.
SELECT run_id, config_id, (epoch_us(run_end) - epoch_us(run_start)) / 1e6 AS seconds,
       run_start >= TIMESTAMP '2025-06-01' AS held_out
FROM run_log
WHERE status = 'SUCCESS' AND config_id IS NOT NULL AND run_end >= run_start
