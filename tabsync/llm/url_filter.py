"""Allow or block pages using host and path rules, without joining the pages to the rules.

A URL can only match rules that consist of a suffix of its host followed by a prefix of its path. These candidate
keys, across all pages, form the universe of two Bloom filter cascades: one separates rules from other strings, and
the other separates block rules from allow rules. Pages are then classified map-side, without being shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from tabsync.functions.columns import constant, with_pushdown_barrier
from tabsync.llm.arrays import lengths_to_offsets
from tabsync.llm.bloom_cascade import build_cascade, contains, key_hashes

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` have a ``host``, a ``path`` that is empty or starts with a slash, and a ``verdict`` (allow or block).
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host, then in favor of block. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path extends
    from there to the next ``?`` or ``#``. A null URL, or one without ``://``, has an empty host and path. A null
    rule path is treated as empty, and other malformed rules are ignored. Every row is returned, including very long
    and duplicate ones. Existing columns with the four output names are replaced. Either input may be empty.
    """
    valid_rules = _normalize_rules(rules)
    # Safe to collect: there are at most a few hundred distinct label counts and path lengths for any number of rules.
    label_counts, path_lengths = valid_rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    base_df = pages.drop("host", "path", "rule", "verdict")
    parsed_df = base_df.select(
        struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    keyed_df = parsed_df.withColumn(
        "keys", _candidate_rule_keys(label_counts, path_lengths)
    )

    lookup_rules = _build_rule_lookup(
        valid_rules, keyed_df.select(explode("keys").alias("key"))
    )
    matched_df = keyed_df.withColumn(
        "blocks", lookup_rules(transform("keys", key_hashes))
    )
    precedences = zip_with(
        "keys",
        "blocks",
        lambda key, is_block: when(
            is_block.isNotNull(), _rule_precedence(key, is_block)
        ),
    )
    best_match_df = matched_df.withColumn("best", array_max(precedences)).select(
        "row", "host", "path", with_pushdown_barrier("best")
    )
    verdict = (
        when(col("best.blocks"), BLOCK)
        .when(~col("best.blocks"), ALLOW)
        .otherwise(default)
    )
    return best_match_df.select(
        "row.*", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        (host != "")
        & left(path, lit(1)).isin("", "/")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.where(is_valid).select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build the rule keys that could match ``host`` and ``path``, for the given label counts and path lengths."""
    domains = transform(
        constant(label_counts, "ARRAY<INT>"),
        lambda label_count: call_function(
            "substring_index", col("host"), lit("."), -label_count
        ),
    )
    prefixes = transform(
        constant(path_lengths, "ARRAY<INT>"), lambda length: left(col("path"), length)
    )
    return flatten(
        transform(
            array_distinct(domains),
            lambda domain: transform(
                array_distinct(prefixes), lambda prefix: concat(domain, prefix)
            ),
        )
    )


def _rule_precedence(key: Column, is_block: Column) -> Column:
    host_length = F.length(substring_index(key, "/", 1))
    return struct(
        F.length(key), host_length, is_block.alias("blocks"), key.alias("rule")
    )


def _build_rule_lookup(
    rules: DataFrame, candidate_keys: DataFrame
) -> Callable[[Column], Column]:
    """Build a UDF that maps each hashed key in an array to true (block), false (allow) or null (not a rule)."""
    cascades = build_cascade(rules, candidate_keys), build_cascade(
        rules.where("blocks"), rules
    )
    broadcast_cascades = rules.sparkSession.sparkContext.broadcast(cascades)

    @arrow_udf("array<boolean>")
    def lookup_rules(keys: pa.Array) -> pa.Array:
        is_rule, is_block = (
            contains(cascade, keys.flatten()) for cascade in broadcast_cascades.value
        )
        offsets = lengths_to_offsets(keys.value_lengths().to_numpy()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(is_block, mask=~is_rule))

    return lookup_rules
