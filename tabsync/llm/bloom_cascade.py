"""Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al., 2017).

The first filter holds the members. The second holds the first filter's false positives from the universe, the
third holds the members that are false positives of the second, and so on until a filter has no false positives.
A key is a member if it passes an odd number of filters before being rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_or, col, lit, struct, xxhash64

from tabsync.llm.arrays import bit_masks, bits_are_set, mix64
from tabsync.runtime import checkpoint_with_metrics

MAX_CASCADE_BYTES = 256 * 1024**2
# Each level triggers Spark jobs, so later levels trade a few extra bits for a lower false positive rate.
_MIN_PROBES = 7

type Level = tuple[int, np.ndarray]
type Cascade = list[Level]


def key_hashes(key: Column) -> Column:
    """Return a 128-bit hash of ``key`` as a struct of ``high`` and ``low``."""
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Cascade:
    """Build the cascade levels, each a probe count and a bit array, from two ``key`` tables that may have duplicates.

    Size is linear in the number of members and logarithmic in the universe; exceeding ``max_bytes`` raises an error.
    The universe is scanned but not shuffled: only keys that pass the first level are processed further.
    """
    spark = members.sparkSession
    members, universe = (
        keys.select(key_hashes(col("key")).alias("key")) for keys in (members, universe)
    )
    included, metrics = checkpoint_with_metrics(members.distinct())
    included_count = metrics["rows"]
    excluded = universe
    excluded_count = universe.count()
    levels: Cascade = []
    while included_count:
        probes = max(
            _MIN_PROBES, math.ceil(math.log2(max(excluded_count, 1) / included_count))
        )
        words = math.ceil(included_count * probes / math.log(2) / 64)
        if 8 * words + sum(bits.nbytes for _, bits in levels) > max_bytes:
            raise ValueError(
                f"the cascade needs more than {max_bytes} bytes; split the list or raise the bound"
            )
        depth = len(levels)
        levels.append((probes, _build_bit_array(included, depth, probes, words)))
        false_positives = excluded.where(
            _make_membership_udf(spark, depth, levels[-1])("key")
        )
        if not depth:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        excluded = included
        excluded_count = included_count
        included, metrics = checkpoint_with_metrics(false_positives)
        included_count = metrics["rows"]
    return levels


def contains(cascade: Cascade, keys: pa.StructArray) -> np.ndarray:
    """Test each :func:`key_hashes` value for membership. The result is exact for members and keys in the universe."""
    is_member = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for depth, level in enumerate(cascade):
        candidates = candidates[_might_contain(keys.take(candidates), depth, level)]
        is_member[candidates] = depth % 2 == 0
    return is_member


def _hash_seeds(keys: pa.StructArray, depth: int) -> np.ndarray:
    high, low = (half.to_numpy().view(np.uint64) for half in keys.flatten())
    return mix64(high + np.uint64(depth)) ^ low


def _bit_positions(seeds: np.ndarray, probe: int, words: int) -> np.ndarray:
    return (mix64(seeds + np.uint64(probe)) % np.uint64(64 * words)).astype(np.int64)


def _might_contain(keys: pa.StructArray, depth: int, level: Level) -> np.ndarray:
    (probes, bits), seeds, candidates = (
        level,
        _hash_seeds(keys, depth),
        np.arange(len(keys)),
    )
    for probe in range(probes):
        candidates = candidates[
            bits_are_set(bits, _bit_positions(seeds[candidates], probe, len(bits)))
        ]
    return np.bincount(candidates, minlength=len(keys)) > 0


def _make_membership_udf(
    spark: SparkSession, depth: int, level: Level
) -> Callable[[str], Column]:
    broadcast_level = spark.sparkContext.broadcast(level)

    @arrow_udf("boolean")
    def might_contain_udf(keys: pa.Array) -> pa.Array:
        return pa.array(_might_contain(keys, depth, broadcast_level.value))

    return might_contain_udf


def _build_bit_array(
    keys: DataFrame, depth: int, probes: int, words: int
) -> np.ndarray:
    """Build one level's bit array. Executors set the bits, and the driver collects at most one row per word."""
    masks = keys.mapInArrow(
        partial(_emit_bit_masks, depth, probes, words), "word BIGINT, mask BIGINT"
    )
    merged = masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(words, np.int64)
    bits[merged["word"].to_numpy()] = merged["mask"].to_numpy()
    return bits.view(np.uint64)


def _emit_bit_masks(
    depth: int, probes: int, words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds = _hash_seeds(batch["key"], depth)
        for probe in range(probes):
            positions = _bit_positions(seeds, probe, words)
            yield pa.record_batch(
                {"word": positions >> 6, "mask": bit_masks(positions).view(np.int64)}
            )
