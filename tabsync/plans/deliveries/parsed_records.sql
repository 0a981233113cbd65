-- The cells of every record of a readable file.
-- uses: readable_files
SELECT file_id, record_no, len(fields) IS DISTINCT FROM len(column_names) AS malformed,
       CASE WHEN len(fields) = len(column_names) THEN list_transform(fields, lambda field: if(list_contains([
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
           'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ], field), NULL, field)) END AS cells
FROM split_lines JOIN readable_files USING (file_id)
WHERE record_no IS NOT NULL
