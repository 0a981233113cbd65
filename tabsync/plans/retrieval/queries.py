"""Queries over a dataset's schemas, documents and questions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tabsync.jobs.schema_index import SchemaIndex
from tabsync.models import served
from tabsync.models.embedders import Embedder, HashingEmbedder
from tabsync.models.generators import Generator, NearestTextGenerator
from tabsync.operators import documents
from tabsync.plans.schemas.queries import (
    DEFAULT_AS_OF_TIME,
    current_schema,
    schema_as_of,
)
from tabsync.runtime import new_scratch_path, ensure_min_partitions
from tabsync.schemas import EMBEDDING_DIM, SOURCE
from tabsync.search import retrieval
from tabsync.search.cell_index import IvfIndex
from tabsync.search.clustering import Clustering
from tabsync.search.projection import Projection
from tabsync.search.retrieval import CONTEXT_SIZE, SEARCH_SIZE
from tabsync.sinks.tables import SnapshotTable
from tabsync.sinks.vector_store import VectorStore
from tabsync.sources.dataset import read_table

STAND_IN_EMBEDDER = HashingEmbedder()
STAND_IN_GENERATOR = NearestTextGenerator()


def _read_valid_vectors(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return retrieval.filter_valid_vectors(read_table(spark, data_dir, table))


def _write_and_read_back(df: DataFrame, path_label: str) -> DataFrame:
    return (
        SnapshotTable(df.sparkSession, new_scratch_path(df.sparkSession, path_label))
        .publish(df)
        .read()
    )


def _create_schema_index(columns: DataFrame, embedder: Embedder) -> SchemaIndex:
    index = SchemaIndex(
        columns.sparkSession,
        new_scratch_path(columns.sparkSession, "schema-index"),
        embedder,
    )
    index.build(columns)
    return index


def table_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each source's recorded schema as a text document."""
    return documents.build_table_documents(current_schema(spark, data_dir))


def column_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each schema log entry as a short text document."""
    return documents.build_entry_documents(read_table(spark, data_dir, "schema_log"))


def embed_texts(
    spark: SparkSession, data_dir: str, embedder: Embedder = STAND_IN_EMBEDDER
) -> DataFrame:
    """Compute an embedding for each document."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")
    return embedder.embed(docs, "text").drop("text", "error")


def store_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all document vectors to a vector store in two batches, saving after each, and load it back."""
    doc_vectors = read_table(spark, data_dir, "doc_vectors").select(
        "doc_id", "doc_text", "embedding"
    )
    store = VectorStore(spark, new_scratch_path(spark, "vector-store"), ["doc_id"])
    store.save(doc_vectors.where("xxhash64(doc_id) < 0"))
    store.add(doc_vectors.where("xxhash64(doc_id) >= 0"))
    return store.load()


def build_schema_index(
    spark: SparkSession, data_dir: str, embedder: Embedder = STAND_IN_EMBEDDER
) -> DataFrame:
    """Build the search index over all recorded schemas and read it back."""
    return _create_schema_index(current_schema(spark, data_dir), embedder).store.load()


def build_index_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schema index with the session's served model, reporting each source's failed calls in ``refusal``."""
    embedder = served.get_embedder(
        spark, served.get_response_cache_dir(spark, "embedding")
    )
    store = _create_schema_index(current_schema(spark, data_dir), embedder).store
    return store.load().unionByName(store.refused(), allowMissingColumns=True)


def refresh_schema_index(
    spark: SparkSession, data_dir: str, built_at: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Refresh an index built from the schemas as of ``built_at``, and return the action taken for each source."""
    index = _create_schema_index(
        schema_as_of(spark, data_dir, built_at), STAND_IN_EMBEDDER
    )
    actions = index.refresh(current_schema(spark, data_dir))
    return actions.join(index.store.load(), SOURCE, "left")


def knn_search(spark: SparkSession, data_dir: str, k: int = SEARCH_SIZE) -> DataFrame:
    """Find the exact ``k`` nearest documents for each question."""
    doc_vectors = read_table(spark, data_dir, "doc_vectors").drop("source_table")
    return retrieval.find_nearest_documents(
        read_table(spark, data_dir, "questions"), doc_vectors, k
    )


def retrieve_context(
    spark: SparkSession, data_dir: str, embedder: Embedder = STAND_IN_EMBEDDER
) -> DataFrame:
    """Retrieve the three nearest documents for each benchmark text, using the same embedder for both."""
    questions = read_table(spark, data_dir, "benchmark").toDF("question_id", "question")
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).toDF("doc_id", "doc_text")
    candidates = embedder.embed(docs, "doc_text").select(*docs.columns, "embedding")
    matches = retrieval.find_nearest_documents(
        embedder.embed(questions, "question"), candidates, CONTEXT_SIZE, embedder.width
    )
    return matches.withColumnRenamed("question_id", "item_id")


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM prompt for each question, using its three nearest documents as context."""
    questions = retrieval.filter_nonempty_questions(
        read_table(spark, data_dir, "questions")
    )
    prompts = retrieval.with_prompts(
        retrieval.with_matches(questions, knn_search(spark, data_dir, CONTEXT_SIZE))
    )
    return prompts.selectExpr(
        "question_id", "matches.doc_id AS doc_ids", "context", "prompt"
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = STAND_IN_EMBEDDER,
    generator: Generator = STAND_IN_GENERATOR,
) -> DataFrame:
    """Answer all questions using a persisted schema index and save the answers."""
    index = _create_schema_index(current_schema(spark, data_dir), embedder)
    answers = index.answer(read_table(spark, data_dir, "questions"), generator)
    return _write_and_read_back(answers, "answers").select(
        "question_id", "context_tables", "context", "answer"
    )


def answer_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each question's prompt to the session's served model and save the answer or error.

    Reruns send only the prompts that have no cached answer.
    """
    generator = served.generator(spark, served.get_response_cache_dir(spark, "answer"))
    answers = generator.answer(build_prompts(spark, data_dir).drop("context"))
    return _write_and_read_back(
        answers.select("question_id", "doc_ids", "answer", "error"), "answers"
    )


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate at k, where a hit is a retrieved document about the table that the question references."""
    questions = _read_valid_vectors(spark, data_dir, "questions")
    doc_vectors = _read_valid_vectors(spark, data_dir, "doc_vectors")
    return retrieval.compute_hit_rates(
        questions, doc_vectors, depths=(1, CONTEXT_SIZE, SEARCH_SIZE)
    )


def approx_knn_search(
    spark: SparkSession, data_dir: str, k: int = SEARCH_SIZE
) -> DataFrame:
    """Find the approximate ``k`` nearest documents for each question using a persisted IVF index."""
    doc_vectors = _read_valid_vectors(spark, data_dir, "doc_vectors").selectExpr(
        "doc_id AS item_id", "embedding"
    )
    questions = _read_valid_vectors(spark, data_dir, "questions").selectExpr(
        "question_id AS query_id", "embedding"
    )
    index = IvfIndex(spark, new_scratch_path(spark, "cell-index"))
    index.build(doc_vectors)
    return index.search(questions, k).toDF("question_id", "place", "doc_id", "distance")


def similar_tables(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each document, find the approximate ``k`` nearest documents about other tables."""
    doc_vectors = _read_valid_vectors(spark, data_dir, "doc_vectors").where(
        "source_table IS NOT NULL"
    )
    items = doc_vectors.selectExpr(
        "doc_id AS item_id", "embedding", "source_table AS family"
    )
    queries = items.withColumnRenamed("item_id", "query_id")
    index = IvfIndex(spark, new_scratch_path(spark, "cell-index"))
    index.build(items)
    return index.search(queries, k).toDF("doc_id", "place", "neighbour_id", "distance")


def cluster_vectors(
    spark: SparkSession, data_dir: str, num_clusters: int = 32
) -> DataFrame:
    """Cluster the document vectors into topics and save the centroids."""
    doc_vectors = _read_valid_vectors(spark, data_dir, "doc_vectors")
    clustering = Clustering.fit(doc_vectors, num_clusters)
    _write_and_read_back(clustering.to_frame(spark), "cluster-centres")
    return clustering.assign(doc_vectors).select("doc_id", "cluster_no", "distance")


def compress_vectors(
    spark: SparkSession, data_dir: str, reduced_dim: int = 32
) -> DataFrame:
    """Project the document vectors onto their top principal components and save the components."""
    doc_vectors = _read_valid_vectors(spark, data_dir, "doc_vectors")
    projection = Projection.fit(doc_vectors, EMBEDDING_DIM, reduced_dim)
    _write_and_read_back(projection.to_frame(spark), "projection")
    return projection.apply(doc_vectors).select("doc_id", "reduced", "residual")
