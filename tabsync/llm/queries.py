"""Predefined queries that run each operator on a corpus directory with its production parameters."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, octet_length

from tabsync.llm.corpus import read_corpus_table, text_or_empty
from tabsync.llm.decontamination import flag_contaminated
from tabsync.llm.exact_dedup import find_exact_duplicates
from tabsync.llm.jaccard_join import cluster_near_duplicates
from tabsync.llm.packing import chunk_documents, pack_sequences
from tabsync.llm.sharding import write_shuffled_shards
from tabsync.llm.shingle_sets import SimilarityConfig
from tabsync.llm.token_records import TokenRecords
from tabsync.llm.tokenizing import Encoder
from tabsync.llm.toxicity import REJECT_THRESHOLD, ToxicityModel, fit_toxicity
from tabsync.llm.url_filter import ALLOW, BLOCK, classify_urls
from tabsync.runtime import create_local_dataframe, new_scratch_path

SQL_FOLDER = Path(__file__).parent
URL_RULES = [
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
]
RECORD_END_ID = 2
PIECE_END_ID = 1
SEQUENCE_TOKENS = 4096
SHARDS = 40


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict STRING, host STRING, path STRING"
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are held out from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    scored = train_toxicity_model(docs, data_dir).score(docs)
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and summarize each record."""
    records = TokenRecords(spark, new_scratch_path(spark, "token-records"))
    records.write(_read_documents(spark, data_dir), Encoder(spark), RECORD_END_ID)
    return records.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return compute_piece_placements(_read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept among its exact duplicates."""
    dedup_results = find_exact_duplicates(_read_documents(spark, data_dir))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 85 percent on four-word shingles."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(words=4, percent=85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts, then read them back and summarize each document."""
    sharded = write_shuffled_shards(
        _read_documents(spark, data_dir), new_scratch_path(spark, "shards"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents contaminated by a benchmark item, and report where the match occurs."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out split."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def compute_piece_placements(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = chunk_documents(
        docs, Encoder(docs.sparkSession), PIECE_END_ID, SEQUENCE_TOKENS
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
