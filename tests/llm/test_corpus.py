"""Tests for the Arrow batching of texts sent to Python workers."""

import pyarrow as pa
import pytest

from tabsync.llm.corpus import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    repartition_for_udf,
)


@pytest.fixture
def settings(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield spark.conf
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_limits_arrow_batch_size_without_truncating_texts(spark, settings):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    cores = spark.sparkContext.defaultParallelism
    length = ARROW_BATCH_BYTES // 4
    texts_df = spark.range(0, 8 * cores, numPartitions=cores).selectExpr(
        f"repeat(string(id % 10), {length}) AS text"
    )
    sizes = [
        row.bytes
        for row in repartition_for_udf(texts_df)
        .mapInArrow(measure_batch_sizes, "bytes BIGINT")
        .collect()
    ]
    assert sum(sizes) == 8 * cores * length
    assert max(sizes) <= ARROW_BATCH_BYTES + length


def test_preserves_user_configured_batch_size(spark, settings):
    settings.set(ARROW_BATCH_BYTES_KEY, "1m")
    repartition_for_udf(spark.range(1))
    assert settings.get(ARROW_BATCH_BYTES_KEY) == "1m"
