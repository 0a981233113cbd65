-- The successful runs far from the median of the seven before them.
WITH runs AS (
    SELECT run_id, config_id, rows_read, list_sort(list(rows_read) OVER just_before) AS earlier
    FROM (SELECT *, insert_count + update_count + reject_count AS rows_read FROM run_log)
    WHERE status = 'SUCCESS' AND config_id IS NOT NULL AND run_start IS NOT NULL AND rows_read IS NOT NULL
    WINDOW just_before AS (
        PARTITION BY config_id ORDER BY run_start, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT run_id, config_id, rows_read, earlier[4] AS usual_rows,
       CASE WHEN 3 * rows_read < earlier[4] THEN 'drop' WHEN rows_read > 3 * earlier[4] THEN 'spike' END
           AS anomaly
FROM runs
WHERE len(earlier) = 7 AND anomaly IS NOT NULL
