"""Shared operator helpers for reading documents, keying them and applying keep/drop decisions.

Null text is always treated as empty. A document is keyed by its id and a hash of its text, so a decision joins
back to the right row even when ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tabsync.runtime import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    set_default_conf,
    broadcast_if_small,
    ensure_min_partitions,
)

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text``, so input columns cannot collide with intermediate ones."""
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def repartition_for_udf(texts: DataFrame) -> DataFrame:
    """Repartition ``texts`` across all cores and limit Arrow batches to about ``ARROW_BATCH_BYTES``.

    Both the JVM and the Python worker buffer a whole batch, which by default is ten times what a task processes at
    once. The batch size is a session-level setting; a value set by the user is not overridden.
    """
    set_default_conf(texts.sparkSession, ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return ensure_min_partitions(texts)


def dedup_priority() -> Column:
    """Return the sort key for choosing which duplicate to keep: lowest id first, nulls last, then by text hash."""
    return struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)


def join_by_document(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``annotations`` to ``docs`` on ``DOCUMENT_KEY``, broadcasting them if small to avoid shuffling text."""
    same_id = col("doc.doc_id").eqNullSafe(col("fact.doc_id"))
    same_text = xxhash64(text_or_empty("doc.text")) == col("fact.text_hash")
    joined = docs.alias("doc").join(
        broadcast_if_small(annotations).alias("fact"), same_id & same_text, how
    )
    return joined.select(
        "doc.*",
        *(f"fact.{name}" for name in annotations.columns if name not in DOCUMENT_KEY),
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``docs`` whose key is not in ``excluded``, preserving all columns."""
    return join_by_document(
        docs, excluded.select(*DOCUMENT_KEY).distinct(), "left_anti"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``docs`` marked ``kept`` in the materialised ``decisions``, deduplicated by id and text."""
    retained = exclude_documents(docs, decisions.where("NOT kept"))
    if (
        decisions.where("kept")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return retained
    row = struct("*")
    keyed = retained.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), row.alias("row")
    )
    return (
        keyed.groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def exclusive_running_sum(
    value_col: str, order_col: str, *partition_cols: str
) -> Column:
    """Sum ``value_col`` over a partition's preceding rows. Meant for summaries, such as one row per file or block."""
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_rows), lit(0))
