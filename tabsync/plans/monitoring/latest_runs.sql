-- The twenty latest runs.
SELECT row_number() OVER (ORDER BY run_start DESC NULLS FIRST, run_id DESC)::INTEGER AS place,
       run_id, source_table, status, run_start, run_end
FROM run_log
QUALIFY place <= 20
