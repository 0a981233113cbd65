"""Read tables from a dataset, a folder that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsync import schemas

TABLE_SCHEMAS = {
    "load_configs": schemas.LOAD_CONFIGS,
    "cursor_configs": schemas.CURSOR_CONFIGS,
    "config_requests": schemas.CONFIG_REQUESTS,
    "csv_files": schemas.CSV_FILES,
    "csv_records": schemas.CSV_RECORDS,
    "catalog_columns": schemas.CATALOG_COLUMNS,
    "schema_log": schemas.SCHEMA_LOG,
    "run_log": schemas.RUN_LOG,
    "doc_vectors": schemas.DOC_VECTORS,
    "questions": schemas.QUESTIONS,
    "member_updates": """
        update_id BIGINT, member_id STRING, full_name STRING, email STRING, age INT, town STRING,
        balance DECIMAL(12,2), verified BOOLEAN, joined_on DATE, updated_at TIMESTAMP_NTZ, notes STRING
    """,
    "member_target": """
        member_id STRING, update_id STRING, full_name STRING, email STRING, age STRING, town STRING,
        balance STRING, verified STRING, joined_on STRING, updated_at STRING, notes STRING, tier STRING
    """,
    "stock_counts": """
        count_id BIGINT, depot_no INT, article_no BIGINT, quantity INT, unit_cost DECIMAL(12,2),
        counted_at TIMESTAMP_NTZ
    """,
    "documents": "doc_id BIGINT, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
