"""Tests for tokenization, indexed token records, and separator scanning of flat token files."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tabsync.llm import tokenizing
from tabsync.llm.corpus import read_corpus_table
from tabsync.llm.queries import stored_token_records
from tabsync.llm.token_counts import count_tokens, list_token_files
from tabsync.llm.token_records import TokenRecords, from_record, to_record
from tests.comparing import assert_rows_equal
from tests.llm.texts import make_edge_case_documents, sample_words


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    fragments = [
        *"aZ9'.Σİß \n\t\x0b\x1c\x85\u00a0\u0301\u2003日😀",
        "'s",
        "ll",
        "<|endoftext|>",
        "the",
    ]
    encoder = tokenizing.Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        ((_, ids),) = encoder.encode([pa.record_batch({"text": texts})], end_id=7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [row.tolist() for row in ids.rows()] == expected


def test_encoder_matches_tokenizer_on_latin_characters(encoder, ids_of):
    texts = [
        f"{char} a{char} {char}B. x{char}{char}y?! {char}'s.\n"
        for char in map(chr, range(1, 0x250))
    ]
    ((_, ids),) = encoder.encode([pa.record_batch({"text": texts})], end_id=7)
    assert [row.tolist() for row in ids.rows()] == [
        [*ids_of(text), 7] for text in texts
    ]


def test_stored_token_offsets_follow_doc_id_order(spark, sample_dir, ids_of):
    rows = sorted(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encoded = [[*ids_of(text), 2] for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, _), ids, offset in zip(rows, encoded, offsets, strict=False)
    ]
    assert_rows_equal(stored_token_records(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_in_sorted_and_shuffled_order(
    spark, documents, encoder, ids_of, tmp_path
):
    rng = random.Random(2)
    rows = make_edge_case_documents() + [
        (doc_id, " ".join(sample_words(rng, 20))) for doc_id in range(200)
    ]
    records = TokenRecords(spark, f"file://{tmp_path}/a set")
    records.write(documents(rows), encoder, end_id=70_000, files=4)
    # Simulate a partial file left behind by a lost task.
    (tmp_path / "a set" / "part-000001-lost.records").write_bytes(b"half a record")

    ordered_rows = records.read().orderBy("record").collect()
    assert_rows_equal(
        records.read().select("doc_id", "ids"),
        [(key, pack_token_ids([*ids_of(text), 70_000])) for key, text in rows],
    )
    assert [row.doc_id for row in ordered_rows] == sorted(
        (key for key, _ in rows), key=lambda key: (key is not None, key)
    )
    assert [row.start for row in ordered_rows[1:]] == list(
        accumulate(row.n_tokens for row in ordered_rows[:-1])
    )
    shuffled_rows = records.read_shuffled(seed=1).collect()
    assert sorted(shuffled_rows) == ordered_rows != shuffled_rows
    assert (
        shuffled_rows
        == records.read_shuffled(seed=1).collect()
        != records.read_shuffled(seed=2).collect()
    )


def test_empty_input_writes_empty_dataset(spark, documents, encoder, tmp_path):
    records = TokenRecords(spark, str(tmp_path))
    records.write(documents([]), encoder, end_id=2)
    assert records.read().isEmpty()


def test_checksums_detect_corruption_at_any_byte():
    record = to_record(5, np.array([1, 2, 3], "<u2"))
    assert from_record(record)[1].tolist() == [1, 2, 3]
    for offset in range(len(record)):
        # Corrupt the record by flipping one bit or truncating it.
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(ValueError, match="checksums"):
                from_record(corrupted)


@pytest.mark.parametrize(
    ("id_type", "tokens_per_block"),
    [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10**6)],
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, id_type, tokens_per_block
):
    doc_lengths_by_file = {
        "a": [0, 0, 5, 300, 6, 0, 13, 1],
        "b c": [6, 6, 6],
        "open": [3, 200],
        "endless": [90],
        "empty": [],
    }
    expected = []
    for name, counts in doc_lengths_by_file.items():
        # The end id's byte pattern also appears across the boundary between two other ids.
        ids = [
            token
            for count in counts
            for token in [*([0x0200, 0x0100] * count)[:count], 2]
        ]
        is_truncated = name in ("open", "endless")
        np.array(ids[:-1] if is_truncated else ids, id_type).tofile(tmp_path / name)
        for doc_index, (count, start) in enumerate(
            zip(counts, accumulate(counts, initial=0), strict=False)
        ):
            expected.append(
                (
                    name,
                    doc_index,
                    start + doc_index,
                    count,
                    not (is_truncated and doc_index == len(counts) - 1),
                )
            )
    files_df = list_token_files(spark, str(tmp_path))
    duplicated_df = (
        files_df.union(files_df)
        .union(files_df.selectExpr("NULL", "length"))
        .withColumn("offset", files_df["path"])
    )
    counts_df = count_tokens(duplicated_df, 2, id_type, tokens_per_block)
    assert_rows_equal(
        counts_df.selectExpr("substring_index(path, '/', -1)", *counts_df.columns[1:]),
        expected,
    )


def test_count_tokens_accepts_empty_directory_and_rejects_truncated_id(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 2).isEmpty()
    (tmp_path / "cut").write_bytes(b"\x02\x00\x01")
    with pytest.raises(PythonException, match="whole 2-byte ids"):
        count_tokens(list_token_files(spark, str(tmp_path)), 2)
