-- The fields of every header (which has no record number) and record; null where the format is broken.
WITH lines AS (
    SELECT file_id, NULL::BIGINT AS record_no, header_text AS record_text FROM csv_files
    UNION ALL
    SELECT file_id, record_no, record_text FROM csv_records WHERE record_text <> ''
)
SELECT *, CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*|),)+') THEN
    list_transform(
        regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",\r\n][^,\r\n]*|),'),
        lambda field: if(field[1] = '"', replace(field[2:-3], '""', '"'), field[1:-2])
    ) END AS fields
FROM lines
