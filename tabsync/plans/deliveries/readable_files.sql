-- The files with a good header, and their column names.
-- uses: split_lines
SELECT file_id, file_path, list_transform(fields, lambda name: lower(name)) AS column_names
FROM csv_files JOIN split_lines USING (file_id)
WHERE record_no IS NULL AND NOT list_contains(fields, '') AND list_unique(column_names) = len(fields)
