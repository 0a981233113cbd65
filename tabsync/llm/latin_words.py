"""Tokenization fast path for plain Latin-1 words. Runs on executors.

The ``tokenizers`` library spends two thirds of its time per word tracking offsets through the normalizer and
pre-tokenizer. When those steps are known to only lowercase a run of Latin-1 letters and apply byte-level encoding,
the model can be called directly.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[.,;:!?]*)$"
# The preprocessing steps for which the fast path is exact, as they appear in the tokenizer's JSON file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class LatinWordEncoder:
    """Encodes words made of Latin-1 letters with optional trailing punctuation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        lowercase_letters = (
            letter for letter in map(chr, range(ord("ß"), 256)) if letter.isalpha()
        )
        byte_level_map = {
            letter: tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in lowercase_letters
        }
        self._spelling = [
            byte_level_map.get(letter, letter) for letter in map(chr, range(256))
        ]

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer uses exactly the preprocessing steps that the fast path supports."""
        config = json.loads(tokenizer_json)
        return (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and all("<" in token["content"] for token in config["added_tokens"])
        )

    @staticmethod
    def split(words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each plain word into lowercased letters and a remainder. Other words go entirely in the remainder."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        return pc.utf8_lower(letters).fill_null(""), pc.coalesce(punctuation, words)

    def ids(self, letter_runs: list[str]) -> list[list[int]]:
        """Return the token ids for each run of letters from :meth:`split`."""
        tokenize = self._model.tokenize
        return [
            [token.id for token in tokenize(letters.translate(self._spelling))]
            for letters in letter_runs
        ]
