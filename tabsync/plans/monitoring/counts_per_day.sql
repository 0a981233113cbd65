-- Runs and rows per day and source.
SELECT run_start::DATE AS run_date, source_system, source_table, count(*) AS run_count,
       count(*) FILTER (status = 'SUCCESS') AS success_runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
       coalesce(sum(insert_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS inserted,
       coalesce(sum(update_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS updated,
       coalesce(sum(reject_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rejected,
       rejected / nullif(inserted + updated + rejected, 0) AS reject_rate
FROM run_log
GROUP BY 1, 2, 3
