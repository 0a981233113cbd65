"""Embed text as fixed-dimension vectors."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, from_json, lower

from tabsync.models.calls import ResponseCache, CallPolicy, Endpoint
from tabsync.runtime import limit_arrow_batch_size
from tabsync.schemas import EMBEDDING_DIM
from tabsync.search.matrices import squared_norms, to_list_array

_SEPARATORS = r"[^\p{L}\p{Nd}]+"
_TEXT_BYTES_PER_SLICE = 1024**2


class Embedder(Protocol):
    """Interface for text embedders. Vectors are only comparable across embedders with the same ``name`` and ``width``."""

    name: str
    width: int

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``embedding`` of ``text_col``, and an ``error`` for each row that failed."""


@dataclass(frozen=True)
class HashingEmbedder:
    """A model-free fallback that computes L2-normalized word counts by feature hashing (Weinberger et al., 2009).

    It captures lexical overlap, not semantic similarity.
    """

    width: int = EMBEDDING_DIM
    name: str = "md5-word-counts"

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """See :meth:`Embedder.embed`. Also adds each text's ``token_count``. ``error`` is always null."""

        @arrow_udf("token_count BIGINT, embedding ARRAY<FLOAT>")
        def embed_udf(lowercase_texts: pa.Array) -> pa.Array:
            return self._embed_batch(lowercase_texts)

        embedded_df = limit_arrow_batch_size(df).withColumn(
            "_hashed", embed_udf(lower(text_col))
        )
        return embedded_df.selectExpr("*", "_hashed.*", "string(NULL) AS error").drop(
            "_hashed"
        )

    def reply_to(self, request: dict[str, Any]) -> dict[str, Any]:
        """Handle a :class:`ServedEmbedder` request locally, for dry runs without a model server."""
        char_groups = groupby(
            request["prompt"].lower(), lambda char: char.isalpha() or char.isdecimal()
        )
        buckets = self._slots(
            "".join(chars) for is_token, chars in char_groups if is_token
        )
        return {
            "embedding": _l2_normalize(
                np.bincount(buckets, minlength=self.width)[None]
            )[0].tolist()
        }

    def _embed_batch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``token_count`` and ``embedding``, in slices as tokens use far more memory than raw text."""
        token_counts = np.empty(len(texts), np.int64)
        vectors = np.empty((len(texts), self.width), np.float32)
        row_sizes = (
            pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
            + self.width
        )
        _, slice_starts = np.unique(
            row_sizes.cumsum() // _TEXT_BYTES_PER_SLICE, return_index=True
        )
        for start, end in pairwise([*slice_starts, len(texts)]):
            counts = self._count_words(texts[start:end])
            token_counts[start:end], vectors[start:end] = counts.sum(
                axis=1
            ), _l2_normalize(counts)
        return pa.StructArray.from_arrays(
            [token_counts, to_list_array(vectors)], ["token_count", "embedding"]
        )

    def _count_words(self, texts: pa.Array) -> np.ndarray:
        """Count each text's words per hash bucket. Each distinct word in ``texts`` is hashed only once."""
        word_lists = pc.split_pattern_regex(texts, _SEPARATORS)
        words = pc.list_flatten(word_lists)
        is_token = pc.not_equal(words, "")
        tokens = words.filter(is_token).dictionary_encode()
        row_indices = pc.list_parent_indices(word_lists).filter(is_token).to_numpy()
        buckets = self._slots(tokens.dictionary.to_pylist())[tokens.indices.to_numpy()]
        return np.bincount(
            row_indices * self.width + buckets, minlength=len(texts) * self.width
        ).reshape(-1, self.width)

    def _slots(self, words: Iterable[str]) -> np.ndarray:
        digests = (
            hashlib.md5(word.encode(), usedforsecurity=False).hexdigest()
            for word in words
        )
        return np.fromiter(
            (int(digest[:8], 16) % self.width for digest in digests), np.int64
        )


def _l2_normalize(counts: np.ndarray) -> np.ndarray:
    return (counts / np.sqrt(np.maximum(squared_norms(counts), 1))[:, None]).astype(
        np.float32
    )


@dataclass(frozen=True)
class ServedEmbedder:
    """An embedder backed by an ``endpoint`` that accepts ``{model, prompt}`` and returns ``{embedding}``.

    Responses are cached under ``reply_path``, so a rerun only sends texts that are new or previously failed.
    """

    endpoint: Endpoint
    reply_path: str
    name: str
    width: int = EMBEDDING_DIM
    policy: CallPolicy = CallPolicy()

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """See :meth:`Embedder.embed`. A vector with the wrong dimension is treated as a failed call."""
        responses = ResponseCache(self.reply_path, self.name, self.policy).with_replies(
            df, text_col, self._fetch
        )
        return responses.withColumn(
            "embedding", from_json("reply", "ARRAY<FLOAT>")
        ).drop("reply")

    def _fetch(self, text: str) -> str:
        vector = self.endpoint({"model": self.name, "prompt": text})["embedding"]
        if len(vector) != self.width:
            raise ValueError(
                f"expected a vector of {self.width} values, got {len(vector)}"
            )
        return json.dumps([float(value) for value in vector], allow_nan=False)
