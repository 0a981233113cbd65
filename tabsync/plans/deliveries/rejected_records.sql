-- The records that cannot be loaded.
-- uses: screened_records
SELECT config_id, file_id, record_no, reject_reason, record_text
FROM screened_records
WHERE reject_reason IS NOT NULL
