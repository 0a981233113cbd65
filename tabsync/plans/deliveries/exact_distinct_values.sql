-- The number of values, and of different values, in each column of each feed.
-- uses: file_cells
SELECT file_path, column_name, count(cell) AS value_count, count(DISTINCT cell) AS distinct_count
FROM file_cells
GROUP BY file_path, column_name
