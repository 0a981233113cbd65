"""Graph algorithms over ``links``, a DataFrame of distinct directed ``source`` to ``target`` edges without self-loops.

Paths can be long, so each algorithm doubles the distance covered per iteration instead of advancing by one edge.
Each iteration is materialized to shared storage, which truncates the query plan and tolerates executor loss. Its
row count determines the salt count for the next iteration's joins.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabsync.operators.skew import (
    salted_join,
    compute_salt_count,
    with_group_aggregates,
)
from tabsync.runtime import run_in_parallel, materialize, observe_metrics

# Path lengths on a cycle double every iteration, so cap them at this value to prevent overflow.
_INFINITE_DEPTH = 2**60


def _materialize_iteration(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, collecting the row count and any additional ``metrics`` during the write.

    A checkpoint would retain the plan's size estimate, which each self-join squares until query planning stalls.
    """
    observed_df, observation = observe_metrics(rows, rows=count("*"), **metrics)
    return materialize(observed_df, "graph-pass"), observation.get


def _extend_paths(paths: DataFrame, edges: DataFrame, row_count: int) -> DataFrame:
    """Extend each path with every edge that starts at its target, summing their ``hops``."""
    next_edges = edges.selectExpr(
        "source AS target", "target AS next_target", "hops AS next_hops"
    )
    joined = salted_join(
        paths, next_edges, ["target"], ["source"], salts=compute_salt_count(row_count)
    )
    return joined.selectExpr(
        "source", "next_target AS target", "hops + next_hops AS hops"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``source`` to every other reachable node.

    Once all distances up to d are known, a longer shortest path is a path of exactly d hops followed by a known
    path (Ioannidis, 1986). Each path is therefore built once, rather than once per possible split point.
    """
    paths = links.withColumn("hops", lit(1))
    max_hops = 1
    while True:
        is_frontier = col("hops") == max_hops
        paths, stats = _materialize_iteration(paths, longest=count_if(is_frontier))
        if not stats["longest"]:
            return paths
        extended_paths = _extend_paths(
            paths.where(is_frontier), paths, stats["rows"]
        ).where("source <> target")
        paths = _keep_shortest_paths(paths.union(extended_paths))
        max_hops = 2 * max_hops


def shortest_paths_from(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute :func:`shortest_paths` from the ``source`` nodes in ``start_nodes``; each reaches itself in 0 hops.

    This avoids the full transitive closure, which could be far larger. Instead, each node gains one shortcut edge
    per iteration, twice as long as its previous one, and paths are extended by edges and shortcuts until convergence.
    """
    edges, graph_stats = _materialize_iteration(
        links.selectExpr("source", "target", "1L AS hops")
    )
    extendable_edges = edges.join(
        edges.selectExpr("source AS target"), "target", "left_semi"
    )
    shortcuts = extendable_edges.groupBy("source").agg(
        F.min("target").alias("target"), F.min("hops").alias("hops")
    )
    paths = start_nodes.selectExpr("source", "source AS target", "0L AS hops")
    previous_stats = graph_stats
    while True:
        next_paths = _keep_shortest_paths(
            paths.union(_extend_paths(paths, edges, previous_stats["rows"]))
        )
        next_shortcuts = _extend_paths(shortcuts, shortcuts, graph_stats["rows"]).where(
            col("hops") <= graph_stats["rows"]
        )
        (paths, stats), (shortcuts, _) = run_in_parallel(
            links.sparkSession,
            [
                partial(_materialize_iteration, next_paths, length=F.sum("hops")),
                partial(_materialize_iteration, next_shortcuts),
            ],
        )
        if stats == previous_stats:
            return paths.withColumn("hops", col("hops").cast("int"))
        edges = edges.union(shortcuts)
        previous_stats = stats


def connected_groups(links: DataFrame, fewest_salts: int = 1) -> DataFrame:
    """Map each ``node`` to its ``leader``, the smallest node in its connected component. Leaders have no row.

    This is the alternating large-star/small-star algorithm of Kiveris et al. (2014). It reconnects edges to the
    smallest neighbor until each component is a star, and never increases the edge count. If one component is known
    to hold many of the edges, set ``fewest_salts`` to force salting regardless of the edge count.
    """
    edges = links.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("other"),
    )
    previous_stats = None
    while True:
        edges, stats = _materialize_iteration(
            edges.distinct(), hash=bit_xor(xxhash64("node", "other"))
        )
        if stats == previous_stats:
            return edges.toDF("node", "leader")
        previous_stats = stats
        salt_count = max(fewest_salts, compute_salt_count(2 * stats["rows"]))

        symmetric_edges = edges.union(edges.select("other", "node"))
        large_star = (
            with_group_aggregates(
                symmetric_edges, ["node"], ["other"], salt_count, least=(F.min, "other")
            )
            .where("other > node")
            .selectExpr("other AS node", "least(node, least) AS other")
        )
        edges = with_group_aggregates(
            large_star, ["node"], ["other"], salt_count, least=(F.min, "other")
        ).selectExpr("if(other = least, node, other) AS node", "least AS other")


def longest_path_depths(links: DataFrame) -> DataFrame:
    """Return the ``depth`` of every ``node`` with an incoming edge: the length of the longest path to it.

    Depth is null for nodes on or downstream of a cycle. A node's depth is the maximum of its terms, each either a
    constant or an open term (another node's depth plus a constant). A node with at most one open term is
    substituted into its dependents, which halves chains and never adds an open term. Once an iteration resolves
    no terms, all remaining open terms depend on a cycle. Fully resolved nodes are substituted first, so nothing
    references them afterwards and the next iteration can drop them.
    """
    terms = links.selectExpr("target AS node", "source AS awaited", "1L AS plus")
    iterations, previous_open_count = [], None
    while True:
        terms, stats = _materialize_iteration(terms, open=count("awaited"))
        iterations.append(terms.withColumn("pass", lit(len(iterations))))
        if stats["open"] in (0, previous_open_count):
            node_states = _summarize_terms(reduce(DataFrame.union, iterations), "pass")
            return node_states.groupBy("node").agg(
                expr("max(if(open = 0, int(floor), NULL)) AS depth")
            )
        previous_open_count = stats["open"]
        salt_count = compute_salt_count(stats["rows"])
        nodes = _summarize_terms(terms)
        pending_terms = _substitute_terms(
            terms.join(nodes.where("open = 0"), "node", "left_anti"),
            nodes,
            salt_count,
            most_open=0,
        )
        terms = _substitute_terms(
            pending_terms, _summarize_terms(pending_terms), salt_count, most_open=1
        )


def _summarize_terms(terms: DataFrame, *group_columns: str) -> DataFrame:
    return terms.groupBy("node", *group_columns).agg(
        count("awaited").alias("open"),
        F.max("awaited").alias("its_awaited"),
        F.max(expr("if(awaited IS NULL, NULL, plus)")).alias("its_plus"),
        F.max(expr("if(awaited IS NULL, plus, 0)")).alias("floor"),
    )


def _substitute_terms(
    terms: DataFrame, nodes: DataFrame, salt_count: int, most_open: int
) -> DataFrame:
    """Replace each reference to a node that has at most ``most_open`` open terms with that node's own terms."""
    is_open = isnotnull("awaited")
    offset = col("plus")
    constant_term = struct(
        lit(None).alias("awaited"), (offset + zeroifnull("floor")).alias("plus")
    )
    open_term = struct(
        col("its_awaited").alias("awaited"),
        (offset + zeroifnull("its_plus")).alias("plus"),
    )
    unchanged = array(struct("awaited", "plus"))
    replacement = when(col("open") > most_open, unchanged).otherwise(
        array(constant_term, open_term)
    )
    dependencies = nodes.withColumnRenamed("node", "awaited")
    return (
        salted_join(
            terms.where(is_open),
            dependencies,
            ["awaited"],
            ["node"],
            "left",
            salt_count,
        )
        .select("node", inline(replacement))
        .union(terms.where(~is_open))
        .groupBy("node", "awaited")
        .agg(least(F.max("plus"), lit(_INFINITE_DEPTH)).alias("plus"))
    )
