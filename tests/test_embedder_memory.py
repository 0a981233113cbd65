"""Tests for the hashing embedder's memory usage on synthetic texts."""

import numpy as np

from tabsync.models.embedders import HashingEmbedder


def test_counts_words_of_large_batch_in_bounded_chunks(spark):
    class MemoryLimitedEmbedder(HashingEmbedder):
        def _count_words(self, texts):
            if texts.nbytes > 2 * 1024**2:
                raise MemoryError(f"{texts.nbytes} bytes of text at once")
            return super()._count_words(texts)

    text_expr = (
        "if(id % 7 = 0, NULL, repeat(concat('word', id, ' and '), 3000)) AS text"
    )
    rows = (
        MemoryLimitedEmbedder()
        .embed(spark.range(200, numPartitions=1).selectExpr(text_expr), "text")
        .collect()
    )
    assert [row.token_count for row in rows] == [
        6_000 if i % 7 else 0 for i in range(200)
    ]
    expected = [
        HashingEmbedder().reply_to({"prompt": row.text or ""})["embedding"]
        for row in rows
    ]
    assert np.array_equal([row.embedding for row in rows], expected)
