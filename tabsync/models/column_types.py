"""Suggest a column's data type from its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    regexp_extract,
    struct,
    try_element_at,
    zeroifnull,
    zip_with,
)

from tabsync.operators.skew import salted_join, compute_salt_count
from tabsync.runtime import checkpoint, checkpoint_with_metrics, collect_metadata

# Pseudo-count given to the prior (the coarser level's estimate) at each smoothing step.
_SMOOTHING = 2.0
_MAX_TYPES = 10_000


def suggest_types(training_df: DataFrame, columns: DataFrame) -> DataFrame:
    """Add a ``suggested_type`` and its ``confidence`` for each ``column_name`` in ``columns``.

    The model counts the data types in ``training_df`` at three levels: overall, by the last word of the name, and
    by the full name. Each level is smoothed towards the previous one, so an unseen name backs off to its last
    word, and an unseen word to the most frequent type.
    """
    counts = checkpoint(
        training_df.where(isnotnull("data_type"))
        .groupBy("column_name", "data_type")
        .count()
    )
    overall_counts = dict(
        collect_metadata(counts.groupBy("data_type").sum("count"), _MAX_TYPES)
    )
    if not overall_counts:
        return columns.selectExpr(
            "*", "string(NULL) AS suggested_type", "double(NULL) AS confidence"
        )

    last_word = regexp_extract("column_name", r"(\p{L}++)\P{L}*+\z", 1)
    counts = counts.withColumn("last_word", last_word)
    features_df, metrics = checkpoint_with_metrics(
        columns.withColumn("last_word", last_word)
    )
    levels = ["last_word", "column_name"]
    for level in levels:
        level_counts = (
            counts.groupBy(level, "data_type")
            .agg(F.sum("count").alias("count"))
            .groupBy(level)
            .agg(
                map_from_entries(collect_list(struct("data_type", "count"))).alias(
                    f"{level}_types"
                ),
                F.sum("count").alias(f"{level}_total"),
            )
        )
        features_df = salted_join(
            features_df,
            level_counts,
            [level],
            columns.columns,
            "left",
            compute_salt_count(metrics["rows"]),
        )

    def score_type(data_type: Column, probability: Column) -> Column:
        for level in levels:
            type_count = zeroifnull(try_element_at(f"{level}_types", data_type))
            probability = (type_count + _SMOOTHING * probability) / (
                zeroifnull(f"{level}_total") + _SMOOTHING
            )
        return struct(
            probability.alias("confidence"), data_type.alias("suggested_type")
        )

    priors = [count / sum(overall_counts.values()) for count in overall_counts.values()]
    best_type = array_max(zip_with(lit(list(overall_counts)), lit(priors), score_type))
    return features_df.withColumn("best", best_type).select(
        *columns.columns, "best.suggested_type", "best.confidence"
    )
