"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabsync.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    split_batches,
    tokenize_whitespace,
    iter_text_slices,
)
from tabsync.llm.latin_words import LatinWordEncoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHE_BYTES = 32 * 1024**2
_TEXT_BYTES_PER_BATCH = 6 * 1024**2
_TEXT_BYTES_PER_RESULT = 1024**2
_TEXTS_PER_CALL = 256
# A tokenizer is assumed to drop whitespace if encoding this text whole and word by word gives the same ids.
_PROBE_TEXT = "One  two's\tthree,\n\n4 56 ; - Ünd\r\x0b\x0cé \u0301a 's ΟΔΟΣ 日本 語 "


class Encoder:
    """A tokenizer broadcast to executors. It does not add special tokens, pad or truncate.

    ``path`` is the tokenizer's JSON file, by default under ``TOKENIZER_DIR``; only the driver needs access to it.
    With ``literal_specials``, special-token strings inside a text are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        literal_specials: bool = False,
    ) -> None:
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        self._literal_specials = literal_specials
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype that fits every token id."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield small row batches with the 32-bit ids of each ``text``, followed by ``end_id``. Runs on executors."""
        # Workers reuse broadcast values across tasks, so the word cache stored here is reused too.
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = _WordEncoder(
                worker_state["definition"], self._literal_specials
            )
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            for rows, (ids, offsets) in worker_state["words"].encode(batch["text"]):
                terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
                yield batch[rows], RaggedArray(
                    terminated_ids, offsets + np.arange(len(offsets))
                )


class _WordEncoder:
    """Encodes each distinct word once if the tokenizer drops whitespace; otherwise encodes whole texts."""

    def __init__(self, definition: str, literal_specials: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_spaces = self._ids([_PROBE_TEXT])[0] == list(
            chain.from_iterable(self._ids(_PROBE_TEXT.split()))
        )
        id_type = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._words = _EncodingCache(self._ids, id_type)
        self._letters = (
            _EncodingCache(LatinWordEncoder(self._tokenizer).ids, id_type)
            if LatinWordEncoder.suits(definition)
            else None
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield token ids in small slices, since materializing them takes many times the memory of the text."""
        slices = iter_text_slices(texts, _TEXT_BYTES_PER_RESULT)
        if not self._drops_spaces:
            yield from ((rows, self._words.ask(texts[rows])) for rows in slices)
            return
        vocabulary, words = tokenize_whitespace(texts)
        ids_by_word = self._look_up(vocabulary.cast(pa.string()))
        for rows in slices:
            word_offsets = words.offsets[rows.start : rows.stop + 1]
            ids = ids_by_word.take(words.values[word_offsets[0] : word_offsets[-1]])
            yield rows, RaggedArray(
                ids.values, ids.offsets[word_offsets - word_offsets[0]]
            )

    def _look_up(self, words: pa.Array) -> RaggedArray:
        if self._letters is None:
            return self._words.look_up(words)
        prefixes, suffixes = LatinWordEncoder.split(words)
        prefix_ids = self._letters.look_up(prefixes)
        suffix_ids = self._words.look_up(suffixes)
        merged_ids = np.insert(
            prefix_ids.values,
            np.repeat(prefix_ids.offsets[1:], suffix_ids.lengths),
            suffix_ids.values,
        )
        return RaggedArray(merged_ids, prefix_ids.offsets + suffix_ids.offsets)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _EncodingCache:
    """Caches the ids that ``encode_fn`` returns for each text, using up to about ``CACHE_BYTES``."""

    def __init__(
        self, encode_fn: Callable[[list[str]], list[list[int]]], id_type: np.dtype
    ) -> None:
        self._encode = encode_fn
        self._id_type = id_type
        self._texts = pa.array([], pa.string())
        self._ids = self.ask(self._texts)

    def look_up(self, texts: pa.Array) -> RaggedArray:
        while (
            self._texts.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > CACHE_BYTES
        ):
            # Evict the newest entries, since frequent words tend to be cached first.
            n_retained = len(self._texts) * 3 // 4
            self._texts = self._texts[:n_retained]
            self._ids = RaggedArray(
                self._ids.values[: self._ids.offsets[n_retained]],
                self._ids.offsets[: n_retained + 1],
            )
        dict_array = texts.dictionary_encode()
        dict_indices = (
            pc.index_in(self._texts, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._texts) + np.arange(len(misses))
        self._learn(dict_array.dictionary.take(misses))
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])

    def ask(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = [np.empty(0, self._id_type)], []
        for chunk in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            rows = self._encode(list(chunk))
            ids.append(np.fromiter(chain.from_iterable(rows), self._id_type))
            lengths.extend(map(len, rows))
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _learn(self, texts: pa.Array) -> None:
        ids, offsets = self.ask(texts)
        self._texts = pa.concat_arrays([self._texts, texts])
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, ids]),
            np.concatenate([self._ids.offsets, self._ids.offsets[-1] + offsets[1:]]),
        )
