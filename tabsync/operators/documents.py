"""Render recorded schemas as text documents for embedding and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    format_string,
    isnull,
    lit,
)

from tabsync.functions.columns import collect_ordered_list
from tabsync.operators.schema_log import SOURCE_COLUMN_KEY
from tabsync.runtime import get_shuffle_partitions
from tabsync.schemas import SOURCE

# Format strings for a table document, one column within it, and a schema log entry document.
TABLE_TEMPLATE = "Table: %s\nColumns: %s"
COLUMN_TEMPLATE = "%s (%s)"
ENTRY_TEMPLATE = "Table: %s\nColumn: %s\nType: %s\nAction: %s"


def _type_label() -> Column:
    return coalesce("data_type", lit("None"))


def build_table_documents(columns: DataFrame) -> DataFrame:
    """Build one ``doc_text`` per source, listing its current ``columns`` in order.

    The partition count is fixed because the documents are small but expensive to embed, and adaptive query
    execution would otherwise coalesce them into a few tasks.
    """
    column_text = format_string(COLUMN_TEMPLATE, "column_name", _type_label())
    column_texts = collect_ordered_list(
        column_text, isnull("ordinal_position"), "ordinal_position", "column_name"
    )
    return (
        columns.repartition(get_shuffle_partitions(columns.sparkSession), *SOURCE)
        .groupBy(*SOURCE)
        .agg(
            count("*").alias("column_count"),
            format_string(
                TABLE_TEMPLATE, "source_table", array_join(column_texts, ", ")
            ).alias("doc_text"),
        )
    )


def build_entry_documents(schema_log: DataFrame) -> DataFrame:
    """Build one ``doc_text`` per schema log entry, so that individual changes are searchable."""
    entry_key = [*SOURCE_COLUMN_KEY, "schema_version"]
    doc_text = format_string(
        ENTRY_TEMPLATE, "source_table", "column_name", _type_label(), "action_type"
    )
    return (
        schema_log.select(*entry_key, "data_type", "action_type")
        .distinct()
        .select(*entry_key, doc_text.alias("doc_text"))
    )
