"""Build packed training sequences from raw documents: toxicity filtering, deduplication and decontamination.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``labels`` and
``benchmark`` tables. Filter stages preserve all input columns, regardless of their names. Null text is treated
as empty, null ids sort last when breaking ties, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsync.llm.corpus import read_corpus_table
from tabsync.llm.decontamination import remove_contaminated
from tabsync.llm.exact_dedup import remove_exact_duplicates
from tabsync.llm.jaccard_join import remove_near_duplicates
from tabsync.llm.queries import compute_piece_placements, train_toxicity_model
from tabsync.llm.shingle_sets import SimilarityConfig
from tabsync.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and remove the documents it flags."""
    return train_toxicity_model(docs, sf_dir).remove_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the lowest id."""
    return remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return remove_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents contaminated with benchmark text."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return compute_piece_placements(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
