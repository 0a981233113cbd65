"""Shared document and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabsync.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from tests.llm.texts import DOCUMENTS_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from (id, text) rows, with conflicting extra columns."""
    return lambda rows: frame(
        DOCUMENTS_SCHEMA, with_conflicting_columns(rows)
    ).repartition(3)


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a function that computes reference token IDs by calling the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
