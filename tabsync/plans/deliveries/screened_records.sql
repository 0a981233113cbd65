-- The records of the keyed deliveries with their key and any reason to reject them.
-- uses: keyed_deliveries, parsed_records
SELECT *, CASE WHEN malformed THEN 'malformed' WHEN list_count(key_values) < len(key_values) THEN 'null_key'
               WHEN contains(record_text, chr(0)) THEN 'nul_character' END AS reject_reason
FROM (
    SELECT *, list_transform(key_columns, lambda name: cells[list_position(column_names, name)]) AS key_values
    FROM keyed_deliveries JOIN parsed_records USING (file_id) JOIN csv_records USING (file_id, record_no)
)
