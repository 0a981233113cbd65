"""Table lineage: a load depends on another load if its source table is that load's target table.

Tables are matched by canonical name only, and both paused and active configs are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tabsync.functions.names import canonical, is_blank
from tabsync.operators import graph
from tabsync.operators.skew import with_group_aggregates
from tabsync.runtime import checkpoint


def _loads(configs: DataFrame) -> DataFrame:
    valid_configs = configs.where(~is_blank("source_table") & ~is_blank("target_table"))
    return valid_configs.select(
        "config_id",
        canonical("source_table").alias("source"),
        canonical("target_table").alias("target"),
    )


def _build_edges(configs: DataFrame) -> DataFrame:
    return (
        _loads(configs).where("source <> target").select("source", "target").distinct()
    )


def compute_transitive_closure(configs: DataFrame) -> DataFrame:
    """Return every upstream/downstream table pair with the minimum number of loads between them."""
    return graph.shortest_paths(_build_edges(configs)).toDF(
        "upstream_table", "downstream_table", "hops"
    )


def find_table_groups(configs: DataFrame) -> DataFrame:
    """Return each table with the name and size of its group (its connected component in the lineage graph)."""
    tables = (
        _loads(configs)
        .select(explode(array("source", "target")).alias("node"))
        .distinct()
    )
    members = tables.join(
        graph.connected_groups(_build_edges(configs)), "node", "left"
    ).selectExpr("node AS table_name", "coalesce(leader, node) AS group_name")
    return with_group_aggregates(
        members, ["group_name"], ["table_name"], group_size=(F.sum, lit(1))
    )


def assign_execution_waves(configs: DataFrame) -> DataFrame:
    """Assign each config an execution ``wave``, or mark it ``blocked`` if it is on or downstream of a cycle."""
    depths = graph.longest_path_depths(_build_edges(configs))
    wave = when(isnull("node"), 1).otherwise(col("depth") + 1)
    return (
        _loads(configs)
        .join(checkpoint(depths), col("source") == col("node"), "left")
        .select("config_id", wave.alias("wave"), wave.isNull().alias("blocked"))
    )


def find_downstream_impact(configs: DataFrame, blocked_configs: DataFrame) -> DataFrame:
    """Return the tables that go stale while ``blocked_configs`` cannot run, each with its nearest blocked config."""
    blocked_targets = checkpoint(
        blocked_configs.where(~is_blank("target_table"))
        .groupBy(canonical("target_table").alias("source"))
        .agg(count("*").alias("configs"), F.min("config_id").alias("config_id"))
    )
    downstream_paths = graph.shortest_paths_from(
        blocked_targets, _build_edges(configs)
    ).join(blocked_targets, "source")
    return downstream_paths.groupBy(col("target").alias("table_name")).agg(
        F.sum("configs").alias("blocked_configs"),
        (F.min("hops") + 1).alias("hops"),
        min_by("config_id", struct("hops", "config_id")).alias("nearest_config_id"),
    )
