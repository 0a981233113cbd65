-- Every cell of every well-formed record; a column of a file without such records has one row of nulls.
-- uses: parsed_records
SELECT file_path, file_id, column_name, ordinal_position, record_no, cells[ordinal_position] AS cell,
       regexp_full_match(cell, '[+-]?[0-9]+') AND (TRY_CAST(cell AS BIGINT) IS NOT NULL OR cell IS NULL)
           AS is_bigint,
       regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
       lower(cell) IN ('true', 'false') AS is_boolean
FROM (
    SELECT file_path, file_id, unnest(column_names) AS column_name,
           generate_subscripts(column_names, 1)::INTEGER AS ordinal_position
    FROM readable_files
) LEFT JOIN (SELECT * FROM parsed_records WHERE NOT malformed) USING (file_id)
