"""Synthetic document generators for tests."""

from __future__ import annotations

import random
from string import ascii_lowercase

# Extra columns, besides the id and text, whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "doc",
    "fact",
    "node",
    "kept",
    "score",
    "features",
    "words",
    "shard",
    "bucket",
    "a.b",
)
DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, " + ", ".join(
    f"`{name}` STRING" for name in CONFLICTING_COLUMNS
)


def generate_vocabulary(size: int, seed: int = 0) -> list[str]:
    """Return a sorted list of ``size`` distinct synthetic words."""
    rng, words = random.Random(seed), set()
    while len(words) < size:
        words.add("".join(rng.sample(ascii_lowercase, rng.randint(2, 9))))
    return sorted(words)


WORDS = generate_vocabulary(3000)


def sample_words(rng: random.Random, n_words: int) -> list[str]:
    """Sample ``n_words`` words from the vocabulary with replacement."""
    return rng.choices(WORDS, k=n_words)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random substitutions, deletions or insertions."""
    result = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(result) + 1)
        result[position : position + rng.randint(0, 1)] = sample_words(
            rng, rng.randint(0, 1)
        )
    return result


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, whitespace-only and very long texts, duplicate rows, and null or reused ids."""
    long_text = " ".join(sample_words(random.Random(7), 60_000))
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (900_001, long_text),
        (
            900_002,
            "Größe ΟΔΟΣ İ é\u0301 日本語 😀 no\u00a0break it's 3.14 <|endoftext|> \x00\x1c end",
        ),
        (900_003, "twice the same row"),
        (900_003, "twice the same row"),
        (900_004, "one id for this text"),
        (900_004, "and for another one"),
        (None, "a row without an id"),
        (None, "twice the same row"),
        (None, None),
    ]


def with_conflicting_columns(documents: list[tuple]) -> list[tuple]:
    """Extend ``(doc_id, text)`` pairs to rows matching ``DOCUMENTS_SCHEMA``."""
    return [
        (doc_id, text, *CONFLICTING_COLUMNS[:-1], None) for doc_id, text in documents
    ]
