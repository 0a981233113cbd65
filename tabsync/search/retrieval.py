"""Retrieve the nearest documents for a table of questions and build prompts from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
)

from tabsync.functions.columns import collect_ordered_list
from tabsync.functions.vectors import is_valid_vector
from tabsync.operators.skew import broadcast_or_salted_join
from tabsync.schemas import EMBEDDING_DIM
from tabsync.search.neighbours import find_nearest_neighbours

# Number of neighbours returned by a plain search, and number of documents included in a prompt.
SEARCH_SIZE, CONTEXT_SIZE = 25, 3

DEFAULT_INSTRUCTION = (
    "Act as an assistant for data engineering. "
    "Answer the question from the context that follows, and say so if the answer is not there."
)
CONTEXT_HEADING = "\n\nContext:\n"
QUESTION_HEADING = "\n\nQuestion:\n"


def filter_valid_vectors(df: DataFrame, width: int = EMBEDDING_DIM) -> DataFrame:
    """Return the rows with a valid ``embedding``."""
    return df.where(is_valid_vector("embedding", width))


def filter_nonempty_questions(questions: DataFrame) -> DataFrame:
    """Return the questions whose text is neither null nor empty."""
    return questions.where(col("question") != "")


def find_nearest_documents(
    questions: DataFrame, documents: DataFrame, k: int, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Return each question's ``k`` nearest documents with ``place``, ``distance`` and the document columns.

    ``questions`` has a ``question_id`` and ``documents`` a ``doc_id``; rows without a valid ``embedding`` are
    skipped. The search uses only ids and vectors; the remaining document columns are joined to the results.
    """
    queries = questions.selectExpr("question_id AS query_id", "embedding")
    neighbours = find_nearest_neighbours(
        queries, documents.selectExpr("doc_id AS item_id", "embedding"), k, width
    )
    ranked = neighbours.toDF("question_id", "place", "doc_id", "distance")
    payload_columns = [
        name for name in documents.columns if name not in ("doc_id", "embedding")
    ]
    if not payload_columns:
        return ranked
    return broadcast_or_salted_join(
        ranked, documents.drop("embedding"), ["doc_id"], ["question_id"]
    ).select(*ranked.columns, *payload_columns)


def with_matches(questions: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``matches``, a possibly empty array of each question's :func:`find_nearest_documents` rows in rank order."""
    match = struct(*neighbours.drop("question_id", "place").columns)
    matches_by_question = neighbours.groupBy("question_id").agg(
        collect_ordered_list(match, "place").alias("matches")
    )
    return questions.join(matches_by_question, "question_id", "left").withColumn(
        "matches", coalesce("matches", array())
    )


def with_prompts(
    matched_questions: DataFrame, instruction: str = DEFAULT_INSTRUCTION
) -> DataFrame:
    """Add ``context``, the concatenated text of each question's ``matches``, and the ``prompt`` built from it."""
    prompt = concat(
        lit(instruction + CONTEXT_HEADING), "context", lit(QUESTION_HEADING), "question"
    )
    return matched_questions.withColumn(
        "context", array_join("matches.doc_text", "\n\n", "")
    ).withColumn("prompt", prompt)


def compute_hit_rates(
    questions: DataFrame, documents: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute the hit rate at each ``k`` in ``depths``, over the questions that mention a source table.

    A question is a hit if its top ``k`` results include a document about a table it mentions.
    """
    documents = documents.select(
        "doc_id", "embedding", lower("source_table").alias("table")
    )
    tokens = array_distinct(regexp_extract_all(lower("question"), lit("[a-z0-9_]+"), 0))
    question_tokens = questions.select("question_id", explode(tokens).alias("table"))
    table_mentions = broadcast_or_salted_join(
        question_tokens,
        documents.select("table").distinct(),
        ["table"],
        spread_by=["question_id"],
    )
    first_hits = (
        table_mentions.join(
            find_nearest_documents(questions, documents, max(depths)),
            ["question_id", "table"],
            "left",
        )
        .groupBy("question_id")
        .agg(F.min("place").alias("place"))
    )
    depth_aggregates = [
        struct(
            lit(k).alias("k"),
            count("*").alias("question_count"),
            count_if(col("place") <= k).alias("hit_count"),
        )
        for k in depths
    ]
    counts = first_hits.agg(array(*depth_aggregates).alias("depths")).select(
        inline("depths")
    )
    return counts.withColumn("hit_rate", try_divide("hit_count", "question_count"))
