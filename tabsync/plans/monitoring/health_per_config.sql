-- Each config's last run, last success and failures since.
WITH runs AS (
    SELECT *, row_number() OVER backwards AS age,
           count(*) FILTER (status = 'SUCCESS') OVER backwards AS successes_since
    FROM run_log
    WHERE run_start IS NOT NULL
    WINDOW backwards AS (PARTITION BY config_id ORDER BY run_start DESC, run_id DESC)
)
SELECT config_id, c.source_table, is_active, count(run_id) AS run_count,
       max(run_id) FILTER (age = 1) AS last_run_id, max(status) FILTER (age = 1) AS last_status,
       max(run_start) FILTER (status = 'SUCCESS') AS last_success_at,
       count(*) FILTER (status = 'FAILED' AND successes_since = 0) AS failures_since
FROM load_configs c LEFT JOIN runs USING (config_id)
GROUP BY config_id, c.source_table, is_active
