-- The runs that started while earlier runs on their target were open.
WITH runs AS (
    SELECT run_id, lower(trim(target_table, ' ')) AS target_name, run_start, run_end
    FROM run_log
    WHERE target_name <> '' AND run_end > run_start
)
SELECT r.run_id, target_name, r.run_start, count(*) AS open_runs, max(e.run_end) AS busy_until
FROM runs r JOIN runs e USING (target_name)
WHERE (e.run_start, e.run_id) < (r.run_start, r.run_id) AND e.run_end > r.run_start
GROUP BY r.run_id, target_name, r.run_start
