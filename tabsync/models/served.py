"""Create clients for served models from the Spark session configuration.

* ``spark.tabsync.embedding.url``, ``.model`` and ``.width``
* ``spark.tabsync.generation.url`` and ``.model``
* ``spark.tabsync.modelConcurrency``: the maximum number of concurrent calls
* ``spark.tabsync.replyFolder``: where the built-in queries cache responses; defaults to the shared directory

If no URL is set, the corresponding fallback handles requests locally within each task. This exercises everything
except the network and model quality.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabsync.models.calls import CallPolicy, HttpEndpoint
from tabsync.models.embedders import HashingEmbedder, ServedEmbedder
from tabsync.models.generators import NearestTextGenerator, ServedGenerator
from tabsync.runtime import parallelism, get_shared_dir
from tabsync.schemas import EMBEDDING_DIM


def get_response_cache_dir(spark: SparkSession, kind: str) -> str:
    """Return the cache directory for ``kind``. The path is stable across restarts, so cached responses are reused."""
    return f"{spark.conf.get('spark.tabsync.replyFolder', None) or get_shared_dir(spark)}/{kind}-replies"


def get_embedder(spark: SparkSession, reply_path: str) -> ServedEmbedder:
    """Return the session's configured embedding model, with responses cached under ``reply_path``."""
    embedding_dim = int(
        spark.conf.get("spark.tabsync.embedding.width", str(EMBEDDING_DIM))
    )
    if url := spark.conf.get("spark.tabsync.embedding.url", None):
        endpoint = HttpEndpoint(url)
        model_name = spark.conf.get("spark.tabsync.embedding.model")
    else:
        fallback = HashingEmbedder(embedding_dim)
        endpoint = fallback.reply_to
        model_name = fallback.name
    return ServedEmbedder(
        endpoint, reply_path, model_name, embedding_dim, _get_call_policy(spark)
    )


def generator(spark: SparkSession, reply_path: str) -> ServedGenerator:
    """Return the session's configured language model, with responses cached under ``reply_path``."""
    if url := spark.conf.get("spark.tabsync.generation.url", None):
        endpoint = HttpEndpoint(url)
        model_name = spark.conf.get("spark.tabsync.generation.model")
    else:
        endpoint = NearestTextGenerator().reply_to
        model_name = "nearest-text"
    return ServedGenerator(endpoint, reply_path, model_name, _get_call_policy(spark))


def _get_call_policy(spark: SparkSession) -> CallPolicy:
    return CallPolicy(
        concurrency=int(
            spark.conf.get("spark.tabsync.modelConcurrency", str(parallelism(spark)))
        )
    )
