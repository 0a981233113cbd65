"""Parse CSV records in parallel, with support for line breaks in quoted fields.

Spark's ``multiLine`` option reads each file in a single task, and one unclosed quote corrupts the records after
it. This module splits files by byte range like plain text, and merges lines only if they form a well-formed
record with the same field count as the header. Otherwise only the line that opens the quote is malformed, and
parsing resumes on the next line.

A single scan merges unambiguous multiline records, parses the records and materializes them. Only the remaining
lines that open a quote, mostly those at split boundaries, are resolved across tasks (see ``csv_spans``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    explode,
    expr,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)

from tabsync.functions import csv
from tabsync.functions.columns import collect_ordered_list
from tabsync.runtime import (
    materialize,
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)
from tabsync.sources.csv_spans import SPLIT_KEY, find_spans

_ROLE_COLUMNS = ("opens", "continues", "closes")
_LINE_METADATA_COLUMNS = ("line_no", "is_header", "width")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, starting ``line_no``, ``record_text`` and ``fields`` of every record under ``path``.

    ``fields`` is null if the record is malformed or is not valid UTF-8. Empty lines are skipped. The first
    record of each file is flagged with ``is_header``.
    """
    fragments, metrics = _assign_line_numbers(_read_fragments(spark, path))
    if metrics["open_headers"]:
        fragments, _ = _assign_line_numbers(
            _merge_spans(fragments, _find_header_spans(fragments)).drop(
                *_LINE_METADATA_COLUMNS
            )
        )
    if metrics["openings"]:
        fragments = _merge_spans(fragments, _find_record_spans(fragments))
    if metrics["misfits"]:
        fragments = _split_invalid_fragments(
            fragments, expr("lines > 1 AND n_fields <> width")
        )
    return fragments.where("is_filled").select(
        "file",
        "line_no",
        "is_header",
        _strip_carriage_return().alias("record_text"),
        when(isnull("garbled"), col("fields")).alias("fields"),
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line or unambiguous multiline record, with its role flags and parsed fields."""
    line = col("value")
    has_quote = line.contains('"')
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        (has_quote & line.rlike(csv.MULTILINE_START_PATTERN)).alias("opens"),
        (~has_quote | line.rlike(csv.MULTILINE_MIDDLE_PATTERN)).alias("continues"),
        (has_quote & line.rlike(csv.MULTILINE_END_PATTERN)).alias("closes"),
        line.cast("binary").alias("raw"),
        lit(1).cast("long").alias("lines"),
    )
    fragments = _parse_fragments(
        raw_lines.mapInArrow(_merge_unambiguous_lines, raw_lines.schema)
    )
    # The text can usually be rebuilt by joining the fields with commas, so store it only when it differs.
    rebuilt_text = array_join("fields", ",")
    materialized = materialize(
        fragments.withColumn("text", nullif("text", rebuilt_text)), "csv-records"
    )
    return materialized.withColumn("text", coalesce("text", rebuilt_text))


def _merge_unambiguous_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge from each line that can only open a record through the next quote, if that line can only close one."""
    for batch in batches:
        opens, continues, closes = (
            batch[role].to_numpy(zero_copy_only=False) for role in _ROLE_COLUMNS
        )
        quote_indices = np.flatnonzero(opens | ~continues)
        first = quote_indices[:-1]
        last = quote_indices[1:]
        is_unambiguous = (opens & ~continues & ~closes)[first] & (closes & ~opens)[last]
        for name in SPLIT_KEY:
            is_unambiguous &= pc.equal(
                batch[name].take(first), batch[name].take(last)
            ).to_numpy(zero_copy_only=False)
        depth_deltas = np.zeros(len(batch) + 1, np.int32)
        (
            depth_deltas[first[is_unambiguous] + 1],
            depth_deltas[last[is_unambiguous] + 1],
        ) = (1, -1)
        offsets = np.flatnonzero(depth_deltas.cumsum() == 0)
        starts, line_counts = offsets[:-1], np.diff(offsets)
        raw = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["raw"]),
            pa.scalar(b"\n", batch["raw"].type),
        )
        overrides = {
            "opens": opens[starts] & (line_counts == 1),
            "raw": raw,
            "lines": line_counts,
        }
        yield pa.record_batch(
            {
                name: overrides[name] if name in overrides else batch[name].take(starts)
                for name in batch.column_names
            }
        )


def _parse_fragments(fragments: DataFrame) -> DataFrame:
    """Parse ``raw`` into ``text`` and ``fields``, keeping the bytes in ``garbled`` if they are not valid UTF-8."""
    decoded = col("raw").cast("string")
    invalid_bytes = when(~is_valid_utf8(decoded), col("raw"))
    return (
        fragments.withColumns(
            {"text": make_valid_utf8(decoded), "garbled": invalid_bytes}
        )
        .withColumns(
            {
                "fields": csv.split_fields(_strip_carriage_return()),
                "is_filled": ~col("text").isin("", "\r"),
            }
        )
        .withColumn("n_fields", zeroifnull(array_size("fields")))
        .drop("raw")
    )


def _raw_text() -> Column:
    return coalesce(col("garbled").cast("string"), "text")


def _strip_carriage_return() -> Column:
    return expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")


def _assign_line_numbers(fragments: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Add ``line_no``, ``is_header`` and the header's field count (``width``) using per-split aggregates.

    Also returns metrics on the remaining work: lines with an unclosed quote (``openings``), headers with one
    (``open_headers``), and splits with merged lines whose field count differs from the header's (``misfits``).
    """
    file_window = Window.partitionBy("file")
    non_empty_serial = expr("if(is_filled, serial, NULL)")
    multiline_width = expr("if(lines > 1, n_fields, NULL)")
    split_stats = fragments.groupBy(*SPLIT_KEY).agg(
        F.sum("lines").alias("split_lines"),
        F.min("serial").alias("first_serial"),
        F.min(non_empty_serial).alias("first_filled"),
        min_by(expr("if(opens, -1, n_fields)"), non_empty_serial).alias("first_width"),
        count_if("opens").alias("openings"),
        F.min(multiline_width).alias("narrowest"),
        F.max(multiline_width).alias("widest"),
    )
    lines_before = F.sum("split_lines").over(file_window.orderBy("split")) - col(
        "split_lines"
    )
    first_record_line = col("first_filled") + col("shift")
    split_stats, metrics = broadcast_if_small_with_metrics(
        split_stats.withColumn("shift", lines_before + 1 - col("first_serial"))
        .withColumn("header_line", F.min(first_record_line).over(file_window))
        .withColumn(
            "width", min_by("first_width", first_record_line).over(file_window)
        ),
        openings=F.sum("openings"),
        open_headers=count_if(col("width") < 0),
        misfits=count_if(expr("narrowest <> width OR widest <> width")),
    )
    metadata_exprs = (
        "serial + shift AS line_no",
        "serial + shift = header_line AS is_header",
        "width",
    )
    return (
        fragments.join(split_stats, SPLIT_KEY).selectExpr(
            *fragments.columns, *metadata_exprs
        ),
        metrics,
    )


def _find_header_spans(fragments: DataFrame) -> DataFrame:
    """Find the line spans of multiline headers. A header may have any number of fields, so commas are not counted."""
    quoted = fragments.where("width < 0 AND (is_header OR NOT continues)").withColumn(
        "opens", col("is_header")
    )
    return find_spans(
        quoted.withColumns(
            dict.fromkeys(("opening_commas", "later_commas", "wanted_commas"), lit(0))
        )
    )


def _find_record_spans(fragments: DataFrame) -> DataFrame:
    comma_counts = {
        "opening_commas": when(
            col("opens"), csv.count_delimiters(col("text"))
        ).otherwise(0),
        "later_commas": csv.count_delimiters(concat(lit('"'), "text")),
        "wanted_commas": col("width") - 1,
    }
    quoted = fragments.where(col("text").contains('"')).withColumns(comma_counts)
    return find_spans(quoted.where("opens OR NOT continues OR later_commas > 0"))


def _merge_spans(fragments: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge the lines of each span into a single fragment that keeps the first line's position."""
    span_lines = spans.select(
        "file", "first", explode(sequence("first", "last")).alias("line_no")
    )
    tagged = fragments.join(broadcast_if_small(span_lines), ["file", "line_no"], "left")
    merged = (
        tagged.where(isnotnull("first"))
        .groupBy("file", "first")
        .agg(
            F.min(struct(*_LINE_METADATA_COLUMNS, "split", "serial")).alias("place"),
            array_join(collect_ordered_list(_raw_text(), "line_no"), "\n")
            .cast("binary")
            .alias("raw"),
            count("*").alias("lines"),
        )
        .select(
            "file",
            "place.*",
            "raw",
            "lines",
            *(lit(False).alias(role) for role in _ROLE_COLUMNS),
        )
    )
    return (
        tagged.where(isnull("first"))
        .drop("first")
        .unionByName(materialize(_parse_fragments(merged), "csv-borders"))
    )


def _split_invalid_fragments(fragments: DataFrame, is_invalid: Column) -> DataFrame:
    """Split invalid fragments back into single lines. Latin-1 is used because it round-trips arbitrary bytes."""
    lines = split(decode(_raw_text().cast("binary"), "ISO-8859-1"), "\n")
    exploded = fragments.where(is_invalid).select(
        "file", "line_no", "is_header", posexplode(lines)
    )
    exploded = exploded.selectExpr(
        "file",
        "line_no + pos AS line_no",
        "is_header",
        "encode(col, 'ISO-8859-1') AS raw",
    )
    return fragments.where(~is_invalid).unionByName(
        _parse_fragments(exploded), allowMissingColumns=True
    )
