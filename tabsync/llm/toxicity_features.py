"""Dense features for the toxicity model, and the term counts used to fit its lexicon. Runs on executors."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabsync.llm.arrays import RaggedArray, mix64, split_batches, tokenize_whitespace

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
CONTEXT_WINDOW_WORDS = 4
STEM_LENGTH = 6
# Minimum evidence of toxicity, in nats, for a term to belong to each lexicon tier.
EVIDENCE_TIERS = (4, 8, 16, 32)

_EDGE_PUNCTUATION = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|" + "|".join(
    3 * letter for letter in ascii_lowercase
)
_REPEATED_LETTER = re.compile(r"([a-z])\1{2,}")


class Lexicon(NamedTuple):
    """Words and stems with a matrix of toxicity ``evidence``: one row per version, one column per term."""

    terms: pa.Array
    evidence: np.ndarray


class _TokenizedBatch(NamedTuple):
    """A batch's distinct words as ``written``, their normalized ``forms`` and ``stems``, and ``texts`` as word ids."""

    written: pa.Array
    forms: pa.Array
    stems: pa.Array
    disguised: pa.Array
    texts: RaggedArray


def _tokenize_batch(texts: pa.Array) -> _TokenizedBatch:
    vocabulary, words = tokenize_whitespace(texts)
    forms = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION).cast(pa.string())
    is_obfuscated = pc.match_substring_regex(forms, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_LETTER.sub(r"\1", form.translate(LEETSPEAK_TABLE))
        for form in forms.filter(is_obfuscated).to_pylist()
    ]
    forms = pc.replace_with_mask(
        forms, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    # A trailing space distinguishes stems from words, which never contain one.
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(forms, 0, STEM_LENGTH), "", " "
    )
    return _TokenizedBatch(vocabulary, forms, stems, is_obfuscated, words)


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one feature row per full text, using the lexicon version assigned to that text.

    Features are the hit count and density per tier and the maximum evidence, for both words and stems; the rates of
    second-person pronouns, hits near one, all-caps words, words with "!" or "?" and obfuscated words; and word count.
    """
    tokenized = _tokenize_batch(texts)
    (word_ids, offsets), text_indices = tokenized.texts, tokenized.texts.owners()
    n_words = np.maximum(tokenized.texts.lengths, 1)

    def find_positions(vocabulary_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(vocabulary_mask.to_numpy(zero_copy_only=False)[word_ids])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts))

    features, hits = [], []
    for terms in (tokenized.forms, tokenized.stems):
        lexicon_indices = pc.index_in(terms, value_set=lexicon.terms)
        positions = find_positions(lexicon_indices.is_valid())
        evidence = lexicon.evidence[
            versions[text_indices[positions]],
            lexicon_indices.fill_null(0).to_numpy()[word_ids[positions]],
        ]
        for tier in EVIDENCE_TIERS:
            tier_counts = count_per_text(positions[evidence >= tier])
            features += [tier_counts, tier_counts / n_words]
        max_evidence = np.zeros(len(texts))
        np.maximum.at(max_evidence, text_indices[positions], evidence)
        features.append(max_evidence)
        hits.append(positions[evidence >= EVIDENCE_TIERS[0]])

    pronouns = find_positions(
        pc.is_in(tokenized.forms, value_set=pa.array(SECOND_PERSON_PRONOUNS))
    )
    all_hits = np.union1d(*hits)
    window_start = np.maximum(
        all_hits - CONTEXT_WINDOW_WORDS, offsets[text_indices[all_hits]]
    )
    window_end = np.minimum(
        all_hits + CONTEXT_WINDOW_WORDS + 1, offsets[text_indices[all_hits] + 1]
    )
    hits_near_pronoun = all_hits[
        np.searchsorted(pronouns, window_end) > np.searchsorted(pronouns, window_start)
    ]
    all_caps = find_positions(pc.utf8_is_upper(tokenized.written))
    exclamations = find_positions(pc.match_substring_regex(tokenized.written, "[!?]"))
    rates = [
        count_per_text(positions) / n_words
        for positions in (
            pronouns,
            hits_near_pronoun,
            all_caps,
            exclamations,
            find_positions(tokenized.disguised),
        )
    ]
    return np.column_stack([*features, *rates, tokenized.texts.lengths])


def term_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``texts`` containing each ``term`` by fold and label, given rows of ``text``, ``fold`` and ``toxic``.

    Toxic texts are also grouped by ``context``, a hash of the words adjacent to the term's first occurrence.
    """
    for batch in split_batches(batches):
        tokenized = _tokenize_batch(batch["text"])
        (word_ids, _), text_indices = tokenized.texts, tokenized.texts.owners()
        form_bytes = tokenized.forms.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, form_bytes), np.uint64, len(form_bytes)
        )
        # Pad each text with a zero on both sides.
        padded_hashes = np.zeros(len(word_ids) + len(batch) + 1, np.uint64)
        positions = np.arange(len(word_ids)) + text_indices + 1
        padded_hashes[positions] = hashes[word_ids]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        contexts = (
            mix64(padded_hashes[positions - 1]) ^ padded_hashes[positions + 1]
        ).view(np.int64) * is_toxic
        for terms in (
            tokenized.forms.dictionary_encode(),
            tokenized.stems.dictionary_encode(),
        ):
            term_ids = terms.indices.to_numpy()[word_ids]
            first_positions = np.unique(
                text_indices * len(terms.dictionary) + term_ids, return_index=True
            )[1]
            occurrences = {
                "term": term_ids[first_positions],
                "context": contexts[first_positions],
                "toxic": is_toxic[first_positions],
            }
            table = pa.table(
                {
                    **occurrences,
                    "fold": batch["fold"].take(text_indices[first_positions]),
                }
            )
            counts = table.group_by(table.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            decoded_counts = counts.set_column(
                0, "term", terms.dictionary.take(counts["term"])
            )
            yield from decoded_counts.rename_columns(
                {"count_all": "texts"}
            ).to_batches()
