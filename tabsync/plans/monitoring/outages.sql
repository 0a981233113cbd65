-- The unbroken series of failed runs.
WITH runs AS (
    SELECT *, lead(run_start) OVER timeline AS next_start,
           row_number() OVER timeline
               - row_number() OVER (PARTITION BY config_id, status ORDER BY run_start, run_id) AS island
    FROM run_log
    WHERE config_id IS NOT NULL AND run_start IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    WINDOW timeline AS (PARTITION BY config_id ORDER BY run_start, run_id)
)
SELECT config_id, first(run_id ORDER BY run_start, run_id) AS first_run_id, min(run_start) AS started_at,
       max(run_start) AS last_failed_at, count(*) AS failed_runs,
       last(next_start ORDER BY run_start, run_id) AS recovered_at
FROM runs
WHERE status = 'FAILED'
GROUP BY config_id, island
