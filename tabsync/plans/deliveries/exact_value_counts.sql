-- How often each value occurs in each column of each feed, and how many values that column has.
-- uses: file_cells
SELECT file_path, column_name, cell, count(*) AS occurrences,
       sum(count(*)) OVER (PARTITION BY file_path, column_name) AS value_count
FROM file_cells
WHERE cell IS NOT NULL
GROUP BY file_path, column_name, cell
