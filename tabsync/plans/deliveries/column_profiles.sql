-- Exact statistics of every file column.
-- uses: file_cells
SELECT file_id, column_name, count(record_no) AS row_count, count(record_no) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count, max(occurrences) AS top_count,
       coalesce(max(length(cell)), 0)::INTEGER AS max_length,
       row_count > 0 AND row_count = distinct_count AS can_be_key
FROM (SELECT *, count(cell) OVER (PARTITION BY file_id, column_name, cell) AS occurrences FROM file_cells)
GROUP BY file_id, column_name
