"""Explicit schemas for the tables that the library reads and writes.

Explicit schemas avoid scanning file footers for schema inference on every read and allow streaming reads.
"""

SOURCE = ["source_system", "source_table"]
CATALOG_TABLE_KEY = ["database_name", "table_name"]

CSV, MYSQL, PARQUET = "CSV", "MYSQL", "PARQUET"
SUCCESS, FAILED = "SUCCESS", "FAILED"
ADD, MODIFY, REMOVE = "ADD", "MODIFY", "REMOVE"

EMBEDDING_DIM = 768

LOAD_CONFIGS = """
    config_id BIGINT, source_system STRING, source_database STRING, source_schema STRING,
    source_table STRING, file_path STRING, target_system STRING, target_database STRING,
    target_schema STRING, target_table STRING, primary_key STRING, load_type STRING, is_active BOOLEAN
"""

CURSOR_CONFIGS = f"{LOAD_CONFIGS}, cursor_column STRING"

CONFIG_REQUESTS = """
    request_id BIGINT, submitted_at TIMESTAMP_NTZ, source_system STRING, source_database STRING,
    source_schema STRING, source_table STRING, file_path STRING, target_database STRING,
    target_schema STRING, target_table STRING, primary_key STRING, load_type STRING
"""

CSV_FILES = (
    "file_id BIGINT, file_path STRING, landed_at TIMESTAMP_NTZ, header_text STRING"
)

CSV_RECORDS = "file_id BIGINT, record_no BIGINT, record_text STRING"

CATALOG_COLUMNS = """
    database_name STRING, table_name STRING, scanned_at TIMESTAMP_NTZ, column_name STRING,
    ordinal_position INT, data_type STRING, column_type STRING
"""

SCHEMA_LOG = """
    source_system STRING, source_table STRING, column_name STRING, ordinal_position INT, data_type STRING,
    action_type STRING, old_column_name STRING, new_column_name STRING, schema_version BIGINT,
    recorded_at TIMESTAMP_NTZ
"""

RUN_LOG = """
    run_id BIGINT, config_id BIGINT, source_system STRING, source_table STRING, target_system STRING,
    target_table STRING, run_start TIMESTAMP_NTZ, run_end TIMESTAMP_NTZ, insert_count BIGINT,
    update_count BIGINT, reject_count BIGINT, status STRING, error_message STRING, high_water_mark STRING
"""

AUDIT_LOG = f"{RUN_LOG}, error_kind STRING, cycle STRING, file_id BIGINT, recorded_columns BIGINT, sink STRING"

REJECTS = """
    run_id BIGINT, config_id BIGINT, file_id BIGINT, source_position STRING, reject_reason STRING,
    record_text STRING, cells ARRAY<STRING>
"""

DOC_VECTORS = (
    "doc_id BIGINT, source_table STRING, doc_text STRING, embedding ARRAY<FLOAT>"
)

QUESTIONS = "question_id BIGINT, asked_at TIMESTAMP_NTZ, question STRING, embedding ARRAY<FLOAT>"
