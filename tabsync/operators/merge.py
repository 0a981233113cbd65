"""Operators for merging a batch into a keyed target table whose columns are all strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tabsync.errors import ErrorKind, LoadError
from tabsync.functions.columns import any_of, column, quoted, total, unique_column_name
from tabsync.functions.text import to_canonical_string, has_nul
from tabsync.runtime import checkpoint, checkpoint_and_check_size

MALFORMED = "malformed"
NULL_KEY = "null_key"
NUL_CHARACTER = "nul_character"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# 2^16 HyperLogLog registers give a standard error of 0.4% with a 64 KB sketch.
_KEY_SKETCH_BITS = 16


def require_columns(columns: Sequence[str], required: Sequence[str], side: str) -> None:
    """Raise ``LoadError`` if any ``required`` column is missing. ``side`` names the table in the error message."""
    if missing := [name for name in required if name not in columns]:
        raise LoadError(
            ErrorKind.BAD_TARGET,
            f"the {side} has no column {', '.join(map(repr, missing))}",
        )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``LoadError`` if that produces duplicates."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise LoadError(
            ErrorKind.BAD_HEADER, f"column names differ only in case: {df.columns}"
        )
    return df if names == df.columns else df.toDF(*names)


def cast_columns_to_string(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Convert ``df`` to the target format: lowercase names, and every column not in ``exclude`` cast to string."""
    df = lowercase_column_names(df)
    fields_to_cast = [
        field
        for field in df.schema
        if field.dataType != StringType() and field.name not in exclude
    ]
    return df.withColumns(
        {
            field.name: to_canonical_string(column(field.name), field.dataType)
            for field in fields_to_cast
        }
    )


def reject_reason(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> Column:
    """Return the reason a row is rejected, or null if it is valid. Only ``columns`` (default: all) are checked."""
    columns = df.columns if columns is None else columns
    require_columns(columns, keys, "source")
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return when(any_of(isnull(quoted(key)) for key in keys), NULL_KEY).when(
        has_nul(concat_ws("", *map(quoted, string_columns))), NUL_CHARACTER
    )


def filter_valid_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no null key columns and no NUL characters."""
    return df.where(reject_reason(df, keys).isNull())


def deduplicate_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    columns: Sequence[str] | None = None,
    superseded_as: str | None = None,
) -> DataFrame:
    """Return ``columns`` (default: all) from the latest row for each key, according to ``order_by``.

    This uses an aggregation rather than a window, so each task shuffles one row per key and hot keys cause no skew.
    ``superseded_as`` names an extra column that holds the number of duplicates dropped.
    """
    columns = df.columns if columns is None else columns
    values = struct(*(quoted(name) for name in columns if name not in keys))
    latest_col = unique_column_name("_last", keys)
    superseded_col = unique_column_name("_lost", keys)
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        max_by(values, order_by).alias(latest_col),
        (count("*") - 1).alias(superseded_col),
    )
    select_exprs = [
        quoted(name) if name in keys else f"{latest_col}.{quoted(name)}"
        for name in columns
    ]
    if superseded_as is not None:
        select_exprs.append(f"{superseded_col} AS {quoted(superseded_as)}")
    return latest_df.selectExpr(*select_exprs)


def compute_final_state(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the latest valid row for each key of a typed batch, with all columns cast to string."""
    return cast_columns_to_string(
        deduplicate_latest(filter_valid_rows(df, keys), keys, order_by)
    )


def _get_struct_names(keys: Sequence[str]) -> tuple[str, str]:
    return unique_column_name("_old", keys), unique_column_name("_new", keys)


def _full_outer_join(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on ``keys``, packing each side's non-key columns into a struct that is null if that side lacks the key."""

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        values = ", ".join(quoted(name) for name in df.columns if name not in keys)
        return df.selectExpr(*map(quoted, keys), f"struct({values}) AS {struct_name}")

    require_columns(batch.columns, keys, "source")
    require_columns(target.columns, batch.columns, "target")
    old, new = _get_struct_names(keys)
    return pack_values(target, old).join(
        pack_values(batch, new), list(keys), "full_outer"
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    action_as: str | None = None,
    newer_by: str | None = None,
) -> DataFrame:
    """Upsert ``batch``, which must have at most one row per key, into ``target`` and return the result.

    Matched rows have every batch column overwritten, even with null, and keep their target-only columns. Inserted
    rows have null in those columns. No rows are deleted. ``action_as`` names an extra column that records the
    action taken. If ``newer_by`` is set, a batch row is ignored when the target row has a greater value in that
    column, with nulls ordered first.
    """
    old, new = _get_struct_names(keys)
    keep_condition = f"{new} IS NULL"
    if newer_by is not None:
        keep_condition += (
            f" OR array({old}.{quoted(newer_by)}) > array({new}.{quoted(newer_by)})"
        )

    def build_merge_expr(name: str) -> str:
        old_value = f"{old}.{quoted(name)}"
        new_value = f"{new}.{quoted(name)}"
        return (
            f"if({keep_condition}, {old_value}, {new_value}) AS {quoted(name)}"
            if name in batch.columns
            else old_value
        )

    select_exprs = [
        quoted(name) if name in keys else build_merge_expr(name)
        for name in target.columns
    ]
    if action_as is not None:
        action = f"if({keep_condition}, '{KEPT}', if({old} IS NULL, '{INSERTED}', '{UPDATED}'))"
        select_exprs.append(f"{action} AS {quoted(action_as)}")
    return _full_outer_join(target, batch, keys).selectExpr(*select_exprs)


def sparse_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    action_as: str | None = None,
    newer_by: str | None = None,
) -> DataFrame:
    """Run :func:`upsert` on a large target, shuffling only the matched target rows if the batch is small.

    A full outer join cannot use a broadcast. Instead, if the batch keys are small enough, they are broadcast to
    split the target into matched and unmatched rows.
    """
    batch = checkpoint(batch)
    batch_keys, can_broadcast = checkpoint_and_check_size(
        batch.select(*map(quoted, keys))
    )
    if not can_broadcast:
        return upsert(target, batch, keys, action_as, newer_by)
    matched, unmatched = (
        target.join(broadcast(batch_keys), list(keys), how) for how in ("semi", "anti")
    )
    merged = upsert(
        matched.select(*map(quoted, target.columns)), batch, keys, action_as, newer_by
    )
    return merged.unionByName(
        unmatched if action_as is None else unmatched.withColumn(action_as, lit(KEPT))
    )


def compute_load_counts(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row of the counts that loading a typed batch would produce. Only the keys are shuffled.

    The first row of a new key counts as an insert and every other valid row as an update, so inserts, updates and
    rejects add up to the rows read.
    """
    batch_key = array(
        *(to_canonical_string(column(key), batch.schema[key].dataType) for key in keys)
    )
    incoming_keys = batch.select(
        when(reject_reason(batch, keys).isNull(), batch_key).alias("key"),
        lit(False).alias("stored"),
    )
    existing_keys = target.select(
        array(*map(quoted, keys)).alias("key"), lit(True).alias("stored")
    )
    key_stats = (
        incoming_keys.unionByName(existing_keys)
        .groupBy("key")
        .agg(
            count_if(~col("stored")).alias("batch_rows"),
            bool_or("stored").alias("stored"),
        )
    )
    return key_stats.agg(
        total("batch_rows").alias("rows_read"),
        count_if(isnotnull("key") & ~col("stored")).alias("insert_count"),
        total(when(isnull("key"), col("batch_rows"))).alias("reject_count"),
        count_if(col("batch_rows") == 0).alias("kept_count"),
    ).selectExpr(
        "rows_read",
        "insert_count",
        "rows_read - insert_count - reject_count AS update_count",
        "reject_count",
        "kept_count",
    )


def estimate_merge_size(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate the number of distinct and new keys in a batch using HyperLogLog sketches, without shuffling keys."""

    def hash_keys(df: DataFrame, in_batch: bool) -> DataFrame:
        keys_df = cast_columns_to_string(df.select(*map(quoted, keys))).dropna()
        return keys_df.select(
            xxhash64("*").alias("key"), lit(in_batch).alias("in_batch")
        )

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _KEY_SKETCH_BITS))

    estimates = (
        hash_keys(batch, True)
        .unionByName(hash_keys(target, False))
        .agg(
            count_if("in_batch").alias("batch_rows"),
            count_if(~col("in_batch")).alias("target_rows"),
            estimate_distinct(when(col("in_batch"), col("key"))).alias(
                "batch_keys_estimate"
            ),
            estimate_distinct(col("key")).alias("merged_rows_estimate"),
        )
    )
    return estimates.withColumn(
        "merged_rows_estimate", greatest("merged_rows_estimate", "target_rows")
    ).withColumn("insert_estimate", col("merged_rows_estimate") - col("target_rows"))


def reconcile(
    target: DataFrame,
    source_state: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compare a target with the :func:`compute_final_state` result for its source, key by key.

    ``verdict`` is ``source_only``, ``target_only``, ``equal`` or ``different``. For ``different`` rows,
    ``differing_columns`` lists the mismatched source columns in alphabetical order.
    """
    old, new = map(col, _get_struct_names(keys))
    compared_columns = sorted(set(source_state.columns) - set(keys) - set(ignore))
    mismatches = array(
        *(when(~old[name].eqNullSafe(new[name]), name) for name in compared_columns)
    )
    differing_columns = when(old.isNull() | new.isNull(), array()).otherwise(
        array_compact(mismatches)
    )
    verdict = (
        when(old.isNull(), "source_only")
        .when(new.isNull(), "target_only")
        .when(size("differing_columns") == 0, "equal")
        .otherwise("different")
    )
    return (
        _full_outer_join(target, source_state, keys)
        .withColumn("differing_columns", differing_columns.cast("array<string>"))
        .select(*map(quoted, keys), verdict.alias("verdict"), "differing_columns")
    )
