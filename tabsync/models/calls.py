"""Batch inference against a served model, with request deduplication and response caching."""

from __future__ import annotations

import json
import math
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
)

from tabsync.operators.skew import salted_join, compute_salt_count
from tabsync.runtime import checkpoint_with_metrics
from tabsync.sinks.tables import AppendLog

type Endpoint = Callable[[dict[str, Any]], dict[str, Any]]

_REPLIES_SCHEMA = "request_hash STRING, reply STRING, error STRING, called_at DOUBLE"


@dataclass(frozen=True)
class HttpEndpoint:
    """An endpoint that posts a JSON request to ``url`` and returns the parsed JSON response."""

    url: str
    timeout_seconds: float = 120

    def __call__(self, request: dict[str, Any]) -> dict[str, Any]:
        http_request = urllib.request.Request(
            self.url, json.dumps(request).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and persistence settings for calls to a model server.

    At most ``concurrency`` calls are in flight at once. Each call is attempted up to ``attempts`` times with
    exponential backoff. Responses are persisted about every ``calls_per_save`` calls, which bounds the work lost
    in a crash.
    """

    concurrency: int = 8
    attempts: int = 3
    pause_seconds: float = 0.5
    calls_per_save: int = 100_000


@dataclass(frozen=True)
class ResponseCache:
    """A cache of responses from ``model``, stored at ``path`` and keyed by a hash of the model name and request text."""

    path: str
    model: str
    policy: CallPolicy

    def with_replies(
        self, df: DataFrame, text_col: str, call: Callable[[str], str]
    ) -> DataFrame:
        """Apply ``call`` to ``text_col`` and add its result as ``reply``, or the exception it raised as ``error``.

        Each distinct text is sent once, and only if no earlier run has cached a successful response for it.
        """
        log = AppendLog(df.sparkSession, self.path, _REPLIES_SCHEMA)
        request_text = coalesce(text_col, lit(""))
        keyed_df = df.withColumn(
            "request_hash", sha2(concat_ws("\n", lit(self.model), request_text), 256)
        )
        keyed_df, metrics = checkpoint_with_metrics(keyed_df)

        cached_responses = log.read().where(isnull("error"))
        requests = keyed_df.select(
            "request_hash", request_text.alias("text")
        ).dropDuplicates(["request_hash"])
        self._send(
            requests.join(cached_responses, "request_hash", "left_anti"), call, log
        )

        best_response = max_by(
            struct("reply", "error"), struct(isnull("error"), "called_at")
        )
        responses = (
            log.read()
            .groupBy("request_hash")
            .agg(best_response.alias("best"))
            .select("request_hash", "best.*")
        )
        joined_df = salted_join(
            keyed_df,
            responses,
            ["request_hash"],
            df.columns,
            salts=compute_salt_count(metrics["rows"]),
        )
        return joined_df.drop("request_hash")

    def _send(
        self, requests: DataFrame, call: Callable[[str], str], log: AppendLog
    ) -> None:
        requests, metrics = checkpoint_with_metrics(requests)
        num_chunks = math.ceil(metrics["rows"] / self.policy.calls_per_save)
        # The hex hashes are uniformly distributed, so equal-width ranges contain about the same number of requests.
        boundaries = [f"{i * 16**8 // num_chunks:08x}" for i in range(num_chunks)] + [
            "g"
        ]
        for low, high in pairwise(boundaries):
            chunk_df = requests.where(
                (col("request_hash") >= low) & (col("request_hash") < high)
            )
            partitioned_df = chunk_df.repartition(
                self.policy.concurrency, "request_hash"
            )
            log.append(
                partitioned_df.mapInArrow(
                    partial(_call_batches, call, self.policy), _REPLIES_SCHEMA
                )
            )


def _call_batches(
    call: Callable[[str], str], policy: CallPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        responses, errors = zip(
            *(
                _call_with_retries(call, text, policy)
                for text in batch["text"].to_pylist()
            ),
            strict=True,
        )
        yield pa.record_batch(
            {
                "request_hash": batch["request_hash"],
                "reply": pa.array(responses, pa.string()),
                "error": pa.array(errors, pa.string()),
                "called_at": pa.repeat(time.time(), len(batch)),
            }
        )


def _call_with_retries(
    call: Callable[[str], str], text: str, policy: CallPolicy
) -> tuple[str | None, str | None]:
    error = None
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.pause_seconds * 2 ** (attempt - 1))
        try:
            return call(text), None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    return None, error
