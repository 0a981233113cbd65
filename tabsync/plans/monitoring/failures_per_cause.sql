-- The failed runs by the start of their error text.
SELECT coalesce(nullif(lower(trim(split_part(split_part(error_message, ':', 1), chr(10), 1), ' ')), ''),
                'unknown') AS cause,
       count(*) AS failed_runs, count(DISTINCT config_id) AS config_count,
       min(run_start) AS first_seen, max(run_start) AS last_seen
FROM run_log
WHERE status = 'FAILED'
GROUP BY 1
