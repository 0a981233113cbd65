-- The number of configs, successes and failures.
SELECT (SELECT count(*) FROM load_configs) AS config_count,
       count(*) FILTER (status = 'SUCCESS') AS success_runs, count(*) FILTER (status = 'FAILED') AS failed_runs
FROM run_log
