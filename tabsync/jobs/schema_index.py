"""Vector search index over the recorded schemas, with retrieval-augmented question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tabsync.models.embedders import Embedder
from tabsync.models.generators import Generator
from tabsync.operators.documents import build_table_documents
from tabsync.runtime import checkpoint
from tabsync.schemas import SOURCE
from tabsync.search import retrieval
from tabsync.sinks.vector_store import VectorStore


class SchemaIndex:
    """Stores one document and embedding per source under ``path``, along with the embedder's name and dimension."""

    def __init__(self, spark: SparkSession, path: str, embedder: Embedder) -> None:
        self._embedder = embedder
        self.store = VectorStore(spark, path, SOURCE, embedder.width, embedder.name)

    def build(self, columns: DataFrame) -> None:
        """Rebuild the index from the given active ``columns``. Sources that fail to embed are quarantined."""
        self.store.save(self._embedded(build_table_documents(columns)))

    def refresh(self, columns: DataFrame) -> DataFrame:
        """Update the saved index incrementally, embedding only new or changed documents.

        Returns each source's ``refresh_action``: ``added``, ``changed``, ``kept`` or ``dropped``.
        """
        existing = self.store.load()
        action = (
            when(isnull("old_text"), "added")
            .when(isnull("doc_text"), "dropped")
            .when(col("doc_text") != col("old_text"), "changed")
            .otherwise("kept")
        )
        texts = build_table_documents(columns).join(
            existing.selectExpr(*SOURCE, "doc_text AS old_text"), SOURCE, "full_outer"
        )
        plan = checkpoint(
            texts.select(*SOURCE, "doc_text", action.alias("refresh_action"))
        )
        unchanged = existing.join(
            plan.where(col("refresh_action") == "kept"), SOURCE, "left_semi"
        )
        upserts = self._embedded(
            plan.where(col("refresh_action").isin("added", "changed"))
        )
        self.store.save(upserts.unionByName(unchanged, allowMissingColumns=True))
        return plan.drop("doc_text")

    def answer(self, questions: DataFrame, generator: Generator) -> DataFrame:
        """Answer each non-empty question, using the most similar schemas as context.

        If embedding or generation fails, the question is returned with an ``error`` and a null ``answer``.
        """
        entries = self.store.load().select(
            struct(*SOURCE).alias("doc_id"), "doc_text", "embedding"
        )
        queries = retrieval.filter_nonempty_questions(questions).select(
            "question_id", "question"
        )
        embedded = self._embedder.embed(queries, "question")
        searchable = embedded.where(isnull("error"))
        matches = retrieval.find_nearest_documents(
            searchable, entries, retrieval.CONTEXT_SIZE, self.store.width
        )
        prompts = retrieval.with_prompts(
            retrieval.with_matches(searchable.select(*queries.columns), matches)
        )
        answered = generator.answer(prompts).selectExpr(
            *queries.columns,
            "matches.doc_id.source_table AS context_tables",
            "context",
            "prompt",
            "answer",
            "error",
        )
        failed = embedded.where(isnotnull("error")).select(*queries.columns, "error")
        return answered.unionByName(failed, allowMissingColumns=True)

    def _embedded(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(*SOURCE, "doc_text")
        return self._embedder.embed(texts, "doc_text").select(
            *texts.columns, "embedding", "error"
        )
