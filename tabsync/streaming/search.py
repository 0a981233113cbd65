"""Vector search over a stream of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter

from tabsync.functions.vectors import is_valid_vector
from tabsync.search import retrieval
from tabsync.sinks.tables import AppendLog
from tabsync.sinks.vector_store import VectorStore
from tabsync.streaming.batches import for_each_batch

SEARCH_RESULTS_SCHEMA = (
    "question_id BIGINT, outcome STRING, doc_ids ARRAY<BIGINT>, best_distance DOUBLE"
)


def search_stream(
    questions: DataFrame,
    store: VectorStore,
    results: AppendLog,
    k: int = retrieval.CONTEXT_SIZE,
) -> DataStreamWriter:
    """Append each question's ``k`` nearest documents to ``results``, a log with :data:`SEARCH_RESULTS_SCHEMA`.

    A question with an invalid embedding gets the outcome ``bad_vector`` and does not block other questions.
    """
    documents = store.load().select("doc_id", "embedding")
    is_valid = is_valid_vector("embedding", store.width)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        matches_df = retrieval.find_nearest_documents(
            batch_df, documents, k, store.width
        )
        outcomes_df = batch_df.select(
            "question_id",
            when(is_valid, "searched").otherwise("bad_vector").alias("outcome"),
        )
        results_df = retrieval.with_matches(outcomes_df, matches_df).selectExpr(
            "question_id",
            "outcome",
            "matches.doc_id AS doc_ids",
            "get(matches.distance, 0) AS best_distance",
        )
        results.append(results_df, part=step)

    return for_each_batch(questions.select("question_id", "embedding"), process_batch)
