"""Generate answers from prompts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from tabsync.models.calls import ResponseCache, CallPolicy, Endpoint
from tabsync.search.retrieval import CONTEXT_HEADING


class Generator(Protocol):
    """Interface for generating answers to the output of :func:`tabsync.search.retrieval.with_prompts`."""

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Add each row's ``answer``, and an ``error`` for each row that failed."""


class NearestTextGenerator:
    """A model-free fallback that returns the top retrieved document as the answer."""

    def answer(self, prompts: DataFrame) -> DataFrame:
        """See :meth:`Generator.answer`. The answer is null if there are no matches. ``error`` is always null."""
        return prompts.withColumns(
            {"answer": get("matches.doc_text", 0), "error": lit(None).cast("string")}
        )

    def reply_to(self, request: dict[str, Any]) -> dict[str, Any]:
        """Handle a :class:`ServedGenerator` request locally, for dry runs without a model server."""
        return {
            "response": request["prompt"]
            .partition(CONTEXT_HEADING)[2]
            .partition("\n\n")[0]
        }


@dataclass(frozen=True)
class ServedGenerator:
    """A generator backed by an ``endpoint`` that accepts ``{model, prompt, stream}`` and returns ``{response}``.

    Responses are cached under ``reply_path``, so identical prompts share one answer and a rerun skips calls that
    already succeeded.
    """

    endpoint: Endpoint
    reply_path: str
    name: str
    policy: CallPolicy = CallPolicy()

    def answer(self, prompts: DataFrame) -> DataFrame:
        """See :meth:`Generator.answer`."""
        responses = ResponseCache(self.reply_path, self.name, self.policy).with_replies(
            prompts, "prompt", self._fetch
        )
        return responses.withColumnRenamed("reply", "answer")

    def _fetch(self, prompt: str) -> str:
        answer = self.endpoint({"model": self.name, "prompt": prompt, "stream": False})[
            "response"
        ]
        if not isinstance(answer, str):
            raise TypeError(f"expected text, got {answer!r}")
        return answer
